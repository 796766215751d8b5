"""Memory of Python workers after a task."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from ridewright.llm import byte_bpe, decontamination, exact_dedup, toxicity
from ridewright.llm.memory import given_back


def resident_mb() -> float:
    return int(re.search(r"VmRSS:\s+(\d+)", Path("/proc/self/status").read_text())[1]) / 1024


@pytest.mark.skipif(not Path("/proc/self/status").exists(), reason="reads Linux's process table")
def test_a_finished_task_gives_its_memory_back():
    last, peak = [], []

    def work(batches):
        blocks = [bytes(1000) for _ in range(200_000)]
        last.append(bytes(1000))  # what lies above freed blocks keeps the heap from shrinking by itself
        peak.append(resident_mb())
        yield len(blocks)

    assert list(given_back(work)([])) == [200_000]
    assert resident_mb() < peak[0] - 150


def test_local_functions_reach_the_workers(spark):
    @given_back
    def work(batches):
        yield from batches

    assert spark.range(5).mapInArrow(work, "id long").count() == 5


@pytest.mark.parametrize(
    "work", [byte_bpe._encode, decontamination._clean, exact_dedup._recipes, toxicity._features]
)
def test_tasks_over_whole_corpora_give_their_memory_back(work):
    assert work.__wrapped__
