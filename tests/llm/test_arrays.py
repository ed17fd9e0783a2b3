from unittest.mock import Mock

import pyarrow as pa

from gondola.llm.arrays import iter_byte_slices


def test_releases_unused_memory_after_last_slice(monkeypatch):
    pool = Mock()
    for name in ("default_memory_pool", "system_memory_pool"):
        monkeypatch.setattr(pa, name, lambda: pool)
    observed = [
        (row_slice, pool.release_unused.call_count)
        for row_slice in iter_byte_slices(pa.array(["ab", "cd", "ef"]), 4)
    ]
    assert observed == [(slice(0, 2), 0), (slice(2, 3), 0)]
    assert pool.release_unused.call_count == 2
