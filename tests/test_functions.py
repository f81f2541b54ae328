"""Column expressions on odd inputs."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crease.functions import initials_key, last_word, normalize_text, phonetic_key, remove_marker, surrogate_key


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("x")).first().x


@pytest.mark.parametrize("text, key", [
    ("Rohan Kumar Mehta", "RK Mehta"), ("Rohan  Mehta", "R Mehta"), ("Zubin", " Zubin"),
    ("Rohan Mehta ", "R "), ("A B C D E F G H I Jones", "ABCDEFGH Jones"), (None, None),
    ('Tom "TJ" Jones', "TT Jones"),
])
def test_initials_key(spark, text, key):
    assert _one(spark, initials_key, text) == key


def _initials_by_hand(text):
    words = [w.strip('"') for w in text.split(" ")]
    firsts = "".join(w[:1] for w in words[:9])
    return firsts[:-1] + " " + words[-1]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet='ab"é ', min_size=0, max_size=4), min_size=1, max_size=12))
def test_initials_key_matches_rule(spark, words):
    text = " ".join(words)
    assert _one(spark, initials_key, text) == _initials_by_hand(text)


@pytest.mark.parametrize("text, code", [
    ("RK Singh", "R225"), ("RKSINGH", "R252"), ("AB Kumar", "A125"), ("AB Kamran", "A125"), ("'Tom", "'TOM"),
    (" robert ", "R163"),
])
def test_phonetic_key(spark, text, code):
    assert _one(spark, phonetic_key, text) == code


def test_text_helpers(spark):
    assert _one(spark, normalize_text, "  Ab c ") == "AB C"
    assert _one(spark, remove_marker, " AB Kumar (sub)") == "AB Kumar"
    assert _one(spark, last_word, "Ab Cd Ef") == "Ef"
    assert _one(spark, last_word, "Single") == ""


def test_surrogate_key(spark):
    df = spark.createDataFrame([(1, None, "x-y")], "a bigint, b string, c string")
    got = df.select(surrogate_key(["a", "b", "c"]).alias("h")).first().h
    assert got == hashlib.md5("1-_dbt_utils_surrogate_key_null_-x-y".encode()).hexdigest()
