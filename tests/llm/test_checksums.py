import zlib

import numpy as np

from incident_analytics.llm.checksums import crc32_spans, moved


def test_spans_and_joined_spans_equal_zlib():
    random = np.random.default_rng(1)
    data = random.integers(0, 256, 40_000, dtype=np.uint8)
    sizes = np.concatenate([np.arange(150), [1_000, 20_000]])
    starts = random.integers(0, 20_000, len(sizes))
    crc = crc32_spans(data, starts, starts + sizes)
    assert crc.tolist() == [zlib.crc32(data[s : s + n].tobytes()) for s, n in zip(starts, sizes)]

    joined = moved(crc[:-1], sizes[1:]) ^ crc[1:]
    parts = [data[s : s + n].tobytes() for s, n in zip(starts, sizes)]
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in zip(parts, parts[1:])]
