"""Tests for releasing native memory after materializing intermediate results."""

from __future__ import annotations

import mmap
import os

from jobtally import session
from jobtally.llm import exchange
from jobtally.llm.exchange import store
from jobtally.sources.scratch import materialize
from tests.compare import assert_rows_equal

BLOCK_BYTES = 1 << 16


def resident_share(spark, blocks):
    """Return the fraction of JVM memory ``blocks`` whose middle page is resident in RAM."""
    pages = [(block + BLOCK_BYTES // 2) // mmap.PAGESIZE for block in blocks]
    with open(f"/proc/{spark.sparkContext._gateway.proc.pid}/pagemap", "rb") as pagemap:
        return sum(
            os.pread(pagemap.fileno(), 8, 8 * page)[7] >> 7 for page in pages
        ) / len(pages)


def test_store_releases_freed_memory_to_os(spark, monkeypatch):
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    allocate = platform.allocateMemory
    fill = platform.setMemory
    free = platform.freeMemory
    blocks = sorted(allocate(BLOCK_BYTES) for _ in range(400))
    for block in blocks:
        fill(block, 1, BLOCK_BYTES)
    # Fragment the heap: the C allocator retains freed blocks that lie between live ones.
    freed_blocks = blocks[::2]
    live_blocks = blocks[1::2]

    def materialize_and_free(df, folder):
        materialized_df = materialize(df, folder)
        for block in freed_blocks:
            free(block)
        return materialized_df

    monkeypatch.setattr(exchange, "materialize", materialize_and_free)
    store(spark.range(1))
    resident_fractions = resident_share(spark, freed_blocks), resident_share(
        spark, live_blocks
    )
    for block in live_blocks:
        free(block)
    assert resident_fractions[0] < 0.5 < resident_fractions[1]


def test_store_succeeds_when_jvm_cannot_release_memory(spark, monkeypatch):
    monkeypatch.setattr(session, "_JVM_COMMANDS", "example:type=Absent")
    assert_rows_equal(store(spark.range(2)), [(0,), (1,)])
