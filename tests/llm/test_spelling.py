import re
import zlib
from collections import Counter
from itertools import combinations

from hypothesis import given
from hypothesis import strategies as st

from incident_analytics.llm.spelling import group_spellings, index_entries, pivots, spelling_job


def counted(docs):
    found = Counter()
    for doc_id, text in docs:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if h % 97 == 0:
                at = h % len(word)
                word = word[:at] + word[at + 1 :]
            found[word] += 1
    return {w: n for w, n in found.items() if len(w) >= 5 and n >= 3}


def variants(word):
    """What one deleted letter, or one replaced by a blank, makes of a word."""
    return {word[:i] + word[i + 1 :] for i in range(len(word))}, {
        word[:i] + " " + word[i + 1 :] for i in range(len(word))
    }


def expected(docs):
    words = counted(docs)
    near = {w: set() for w in words}
    by_blank = {}
    for word in words:
        shorter, blanks = variants(word)
        for other in shorter & words.keys():
            near[word].add(other)
            near[other].add(word)
        for blank in blanks:
            by_blank.setdefault(blank, []).append(word)
    for group in by_blank.values():
        for a, b in combinations(group, 2):
            near[a].add(b)
            near[b].add(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        if best and words[best] >= 2 * words[word]:
            form[word] = best
    rows = []
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        rows.append((word, form.get(word), root, n, len(near[word]), words.get(form.get(word))))
    return sorted(rows)


def rows_of(table):
    assert table.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    return sorted(map(tuple, table.collect()))


def test_odd_rows_match_the_definition(spark):
    text = "colour Colour colour colour colour colour color color color colar x fünfzig fünfzig funfzig "
    docs = [(i, text * (i % 3 + 1)) for i in range(30)]
    docs += [(1, text), (None, text), (50, None), (51, ""), (52, "!?"), (53, "ÀÉÎÕÜ àéîõü aéîõü " * 9)]
    docs += [(54, "aaaaa aaaaaa aaaaaaa aaaaaab " * 20_000), (55, "x" * 3_000 + " " + "y" * 40 + " ą")]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS n", "2 AS word")
    want = expected(docs)
    assert any(root != form for _, form, root, *_ in want if form)
    assert rows_of(group_spellings(table)) == want
    assert group_spellings(table.limit(0)).collect() == []


def test_stored_documents_match_the_definition(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    assert rows_of(spelling_job(spark, small_dir)) == expected(map(tuple, docs.collect()))


@given(st.text("abc", min_size=5, max_size=9), st.integers(0, 8), st.sampled_from(["a", "b", "c", ""]), st.booleans())
def test_near_words_share_a_pivot(word, at, letter, insert):
    at %= len(word)
    other = word[:at] + letter + word[at + (not insert) :]
    if len(other) < 5 or other == word:
        return
    rank = {a + b: i for i, (a, b) in enumerate((a, b) for a in "bca" for b in "acb")}
    one, two = ([e for e in index_entries(w, rank)] for w in (word, other))
    meets = lambda a, b: any(
        x[0] == y[0] and abs(x[1] - y[1]) <= 1 and x[2] <= y[2] and x[3] and not (x[4] and y[4])
        for x in a
        for y in b
    )
    assert meets(one, two) or meets(two, one)


def test_pivots_share_no_letter_and_are_rare():
    assert pivots([(5, 0), (1, 1), (2, 2)]) == {(5, 0), (2, 2)}
    assert pivots([(1, 4), (2, 0), (9, 2)]) == {(1, 4), (2, 0)}
