"""End-to-end tests of the studies on edge-case tables, using small ensembles for speed."""

import json
import math
from dataclasses import replace
from hashlib import md5

import numpy as np
import pytest
from moodmill.cluster import create_small_df
from moodmill.plans.workspace import Workspace


def test_pretrained_vectors_are_optional(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    assert not workspace.has_word_vectors()
    short_vectors_df = create_small_df(
        spark,
        [(1, "a", [1.0])],
        "word_rank bigint, word string, embedding array<float>",
    )
    short_vectors_df.write.parquet(f"{tmp_path}/word_vectors.parquet")
    assert not workspace.has_word_vectors()
