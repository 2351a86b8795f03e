"""Fixtures for the corpus operators."""

import pytest

from fitloom.llm.blocks import BLOCK_BYTES


@pytest.fixture
def small_blocks(configure):
    """Lower the block size so a small corpus spans many blocks, shards and tiles."""
    configure({BLOCK_BYTES: 12_000})
