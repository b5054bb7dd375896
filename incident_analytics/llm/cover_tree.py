"""Cover trees over unit vectors, and their dual traversal for linked pairs.

A node covers its vectors by a ball around one of them.  Its children have balls of at
most half the radius, around vectors of the node that are further apart than that radius;
the node's own centre is the first of them.  The traversal goes down two trees at once.
If two balls are too far apart for any link, the pair of nodes is dropped; if they are so
close that all their vectors are linked, they are counted and joined as a whole; else
their children are compared.  So a dense group costs far less than its number of pairs.
"""

from __future__ import annotations

import numpy as np

_LEAF = 16
_CHUNK = 512
#: Margin for rounding: bounds this close to the limit are left to the exact comparison.
_MARGIN = 1e-7


def _distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


class CoverTree:
    """A tree over ``vectors[members]``.  ``order`` lists the members such that each node
    has a range of them, ``start`` to ``end``, its centre first."""

    def __init__(self, vectors: np.ndarray, members: np.ndarray):
        self.order = np.zeros(len(members), np.int64)
        self.start, self.end, self.radius, self.children = [], [], [], []
        waiting = [(members, 0, None)] if len(members) else []
        while waiting:
            found, start, siblings = waiting.pop()
            node = len(self.start)
            if siblings is not None:
                siblings.append(node)
            self.order[start : start + len(found)] = found
            radius = float(_distances(vectors[found] @ vectors[found[0]]).max()) if len(found) > 1 else 0.0
            self.start.append(start)
            self.end.append(start + len(found))
            self.radius.append(radius)
            self.children.append([])
            if len(found) > _LEAF and radius > _MARGIN:
                half = 2.0 ** (np.ceil(np.log2(radius)) - 1)
                for part in _covered(vectors, found, half):
                    waiting.append((part, start, self.children[node]))
                    start += len(part)
        self.start, self.end = np.array(self.start, np.int64), np.array(self.end, np.int64)
        self.radius = np.array(self.radius)
        self.centre = self.order[self.start] if len(members) else self.start
        self.single = self.end - self.start == 1
        self.leaf = np.array([not c for c in self.children], bool)
        self.children = [np.array(c, np.int64) for c in self.children]

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """The vectors of all the ``nodes``."""
        sizes = self.end[nodes] - self.start[nodes]
        before = np.cumsum(sizes) - sizes
        return self.order[np.arange(sizes.sum()) + np.repeat(self.start[nodes] - before, sizes)]


def _covered(vectors: np.ndarray, members: np.ndarray, radius: float) -> list[np.ndarray]:
    """``members`` dealt to centres further apart than ``radius``, each within it."""
    parts = []
    while len(members):
        near = _distances(vectors[members[:_CHUNK]] @ vectors[members].T) <= radius
        size, centres = len(near), []
        covered = np.zeros(size, bool)
        for i in range(size):
            if not covered[i]:
                centres.append(i)
                covered |= near[i, :size]
        near = near[centres]
        # A centre is covered by itself alone, so rounding cannot move it elsewhere.
        near[:, centres] = np.eye(len(centres), dtype=bool)
        owner, taken = near.argmax(axis=0), near.any(axis=0)
        order = np.argsort(np.where(taken, owner, len(centres)), kind="stable")
        cuts = np.cumsum(np.bincount(owner[taken], minlength=len(centres)))
        dealt = np.split(members[order], cuts)
        for centre, part in zip(members[centres], dealt):
            parts.append(np.concatenate([[centre], part[part != centre]]))
        members = np.sort(dealt[-1])
    return parts


class Links:
    """Counts the links of ``vectors``, each of which stands for ``copies`` equal ones, and
    keeps track of the components they form (``label``, the smallest number in each)."""

    def __init__(self, vectors: np.ndarray, copies: np.ndarray, min_cosine: float):
        self.vectors, self.copies, self.min_cosine = vectors, copies, min_cosine
        self.reach = float(np.sqrt(2 - 2 * min_cosine))
        self.counts = np.zeros(len(vectors), np.int64)
        self.label = np.arange(len(vectors))

    def between(self, a: CoverTree, b: CoverTree) -> None:
        """Adds the links from each vector of ``a`` to each of ``b``; within one tree if
        they are the same."""
        if not len(a.order) or not len(b.order):
            return
        one = _Sums(a, self.copies)
        two = one if a is b else _Sums(b, self.copies)
        waiting = [(0, 0)]
        while waiting:
            i, j = waiting.pop()
            same = a is b and i == j
            left, right = a.children[i], b.children[j]
            if not len(left) and not len(right):
                self._compare(a.order[a.start[i] : a.end[i]], b.order[b.start[j] : b.end[j]], same)
                continue
            left = left if len(left) else np.array([i])
            right = right if len(right) else np.array([j])
            # Nodes of one vector are most of all where vectors are far apart.
            single, wide = left[a.single[left]], left[~a.single[left]]
            other_single, other_wide = right[b.single[right]], right[~b.single[right]]
            self._single_pairs(one, single, two, other_single, same)
            for at in range(0, len(wide), _CHUNK):
                part = wide[at : at + _CHUNK]
                waiting += self._children(one, part, two, other_wide[at if same else 0 :], same)
                waiting += self._children(one, part, two, other_single, False)
            for at in range(0, 0 if same else len(other_wide), _CHUNK):
                found = self._children(two, other_wide[at : at + _CHUNK], one, single, False)
                waiting += [(ours, theirs) for theirs, ours in found]
        for sums in {id(one): one, id(two): two}.values():
            self.counts[sums.tree.order] += sums.links()
            self._join(*sums.joined())

    def _single_pairs(self, one, left, two, right, same) -> None:
        """Links nodes of one vector each; if both sides are the ``same``, each pair once."""
        ours, theirs = one.tree.centre[left], two.tree.centre[right]
        for at in range(0, len(left) if len(right) else 0, _CHUNK):
            first = at if same else 0
            part, others = ours[at : at + _CHUNK], theirs[first:]
            linked = self.vectors[part] @ self.vectors[others].T >= self.min_cosine
            if same:
                linked = np.triu(linked, 1)
            rows = np.flatnonzero(linked.any(axis=1))
            if not len(rows):
                continue
            # Sums of whole numbers below 2**53 are exact in doubles.
            linked, part = linked[rows], part[rows]
            links = linked.astype(np.float64)
            self.counts[part] += (links @ self.copies[others]).astype(np.int64)
            self.counts[others] += (self.copies[part] @ links).astype(np.int64)
            # One link of each vector joins most of a dense group; the rest is looked at then.
            self._join(part, others[linked.argmax(axis=1)])
            i, j = np.nonzero(linked & (self.label[part][:, None] != self.label[others]))
            self._join(part[i], others[j])

    def _children(self, one, left, two, right, same) -> list[tuple[int, int]]:
        """Settles the pairs of nodes that are linked as a whole or not at all, and gives
        those to look into.  If both sides are the ``same``, the ``right`` nodes begin
        with those on the left, and each pair is taken once."""
        if not len(left) or not len(right):
            return []
        a, b = one.tree, two.tree
        cosines = self.vectors[a.centre[left]] @ self.vectors[b.centre[right]].T
        if same:
            cosines[np.tril_indices(len(left), -1)] = -2
            np.fill_diagonal(cosines, 1)
        span = a.radius[left][:, None] + b.radius[right]
        near = cosines >= 1 - (self.reach + _MARGIN + span) ** 2 / 2
        if same:
            near[np.tril_indices(len(left), -1)] = False
        whole = near & (span < self.reach - _MARGIN)
        whole &= cosines >= 1 - np.maximum(self.reach - _MARGIN - span, 0) ** 2 / 2
        rows, columns = np.nonzero(near & ~whole)
        if whole.any():
            at, other = np.nonzero(whole)
            self._join(a.centre[left[at]], b.centre[right[other]])
            one.whole[left[at]] = two.whole[right[other]] = True
            if same:
                inside = np.flatnonzero(whole.diagonal())
                whole[inside, inside] = False
                one.inside[left[inside]] = True
            one.extra[left] += whole @ two.weight[right]
            two.extra[right] += one.weight[left] @ whole
        i, j = left[rows], right[columns]
        leaves = a.leaf[i] & b.leaf[j] & ~(same & (i == j))
        # All leaves that can have links with one leaf of the shorter side are compared at once.
        sides = [(i[leaves], a), (j[leaves], b)]
        (some, x), (others, y) = sides if len(left) <= len(right) else sides[::-1]
        order = np.argsort(some, kind="stable")
        found, first = np.unique(some[order], return_index=True)
        for node, near_ones in zip(found.tolist(), np.split(others[order], first[1:])):
            self._compare(x.order[x.start[node] : x.end[node]], y.members(near_ones), False)
        return list(zip(i[~leaves].tolist(), j[~leaves].tolist()))

    def _compare(self, one: np.ndarray, two: np.ndarray, same: bool) -> None:
        linked = self.vectors[one] @ self.vectors[two].T >= self.min_cosine
        if same:
            np.fill_diagonal(linked, False)
        else:
            self.counts[two] += self.copies[one] @ linked
        self.counts[one] += linked @ self.copies[two]
        rows, columns = np.nonzero(linked)
        self._join(one[rows], two[columns])

    def _join(self, one: np.ndarray, two: np.ndarray) -> None:
        label = self.label
        while len(one):
            a, b = label[one], label[two]
            apart = a != b
            if not apart.any():
                break
            one, two, a, b = one[apart], two[apart], a[apart], b[apart]
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
            while (label[label] != label).any():
                label = label[label]
        self.label = label


class _Sums:
    """What a traversal finds for whole nodes of a ``tree``: ``extra`` links of each of a
    node's vectors, nodes all linked ``inside``, and nodes linked as a ``whole``."""

    def __init__(self, tree: CoverTree, copies: np.ndarray):
        self.tree, self.copies = tree, copies[tree.order]
        before = np.concatenate([[0], np.cumsum(self.copies)])
        self.weight = before[tree.end] - before[tree.start]
        self.extra = np.zeros(len(tree.start), np.int64)
        self.inside = np.zeros(len(tree.start), bool)
        self.whole = np.zeros(len(tree.start), bool)

    def _spread(self, values: np.ndarray, shorter: int = 0) -> np.ndarray:
        """For each place in the order, the sum of ``values`` of the nodes around it."""
        steps = np.zeros(len(self.copies) + 1, np.int64)
        np.add.at(steps, self.tree.start, values)
        np.subtract.at(steps, self.tree.end - shorter, values)
        return np.cumsum(steps)[:-1]

    def links(self) -> np.ndarray:
        own = self._spread(self.inside.astype(np.int64)) * self.copies
        return self._spread(self.extra + self.inside * self.weight) - own

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """Neighbours in the order that lie in one node linked as a whole."""
        at = np.flatnonzero(self._spread(self.whole.astype(np.int64), shorter=1))
        return self.tree.order[at], self.tree.order[at + 1]
