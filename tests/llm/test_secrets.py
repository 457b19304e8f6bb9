"""Secret spans. All credentials below are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
import time
from collections import Counter

from pyspark.sql import functions as F

from tunelog.llm.secrets import highest_entropy, secret_spans, window_entropy


def spans(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["spans"] for r in secret_spans(docs).orderBy("doc_id").collect()]


def test_positions_are_code_points_and_short_values_are_dropped(spark):
    assert spans(spark, "😀 Token = 'abc123'", "password=token:abcdefgh", "AKIA1234", "AKIA" + "Z9" * 8) == [
        "assign:2:17", "", "", "access:0:20",
    ]


def test_random_strings_are_added_and_harmless_ones_are_not(spark):
    found = spans(spark, "key 9fQz7LkW2xVb8TnR4mYc", "123e4567-e89b-12d3-a456-426614174000", "keitstlichschenverpfaa", "example9fQz7LkW2xVb8TnR4")
    assert found == ["entropy:4:24", "", "", ""]


def test_only_whole_paths_and_words_are_harmless(spark):
    keys = ["ab/9fQz7LkW2xVb8TnR4mYc", "QzLkWxVbTnRmYcJhGpSd", "qzlkwxvbtnrmycjhgpsd"]
    harmless = ["usr/lib/python3/site-packages", "src/main/java/TextReader2", "getUserAccountSettings", "MAX_LENGTH_OF_A_LINE", "well-known_file/names", "-" * 40, "a/" * 20_000]
    assert spans(spark, *keys, *harmless) == [f"entropy:0:{len(x)}" for x in keys] + [""] * len(harmless)


def test_dates_and_digit_runs_hide_no_secret(spark):
    keys = ["2024-01-01_9fQz7LkW2xVb8TnR4mYc", "9fQz7LkW2xVb8TnR4mYc12345678"]
    harmless = ["backup_2024-01-01_daily", "2024-01-01/2024-12-31", "abcdefghijklmnopqrstuvwxyz0123456789"]
    assert spans(spark, *keys, *harmless) == [f"entropy:0:{len(x)}" for x in keys] + [""] * len(harmless)


PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def test_known_patterns_equal_a_plain_search(spark, odd_docs):
    pick = random.Random(8)
    parts = ["Password: ", "api_key='", "token=", "secret", "AKIA", "\u017fecret=abcdefg ", "0123456789abcdef", "ABCDEF123", "😀", " ", "' ", "\n", "x.y-z"]
    texts = {i: "".join(pick.choices(parts, k=pick.randrange(30))) for i in range(300)}
    texts |= {1000 + r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for r in secret_spans(docs).collect():
        found = []
        for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
            kept = [m for m in re.finditer(pattern, texts[r["doc_id"]], re.A) if len(m[group]) >= least]
            kept = [m for m in kept if not m[0].startswith("\u017f")]
            assert r[f"n_{kind}"] == len(kept)
            found += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in kept]
        listed = ",".join(x for *_, x in sorted(found))
        assert r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()


def test_long_random_strings_take_seconds(spark):
    pick = random.Random(2)
    text = "".join(pick.choices(string.ascii_letters + string.digits, k=1_000_000))
    start = time.monotonic()
    assert spans(spark, text) == ["entropy:0:1000000"]
    assert time.monotonic() - start < 60


def test_entropy_in_pieces_equals_that_of_the_whole(spark):
    texts = [("a" * n + "b0c1d2e3f4g5h6i7j8k9" + "a" * (500 - n),) for n in range(150, 260, 7)]
    table = spark.createDataFrame(texts, "t string").select(window_entropy(F.col("t")), highest_entropy(F.col("t")))
    assert all(abs(whole - pieces) < 1e-9 for whole, pieces in table.collect())


def test_window_entropy_equals_direct_count(spark):
    text = "aaaaaaaaaabbbbbbbbbbabcdefghij0123"
    direct = max(-sum(n / 20 * math.log2(n / 20) for n in Counter(text[i : i + 20]).values()) for i in range(len(text) - 19))
    value = spark.createDataFrame([(text,)], "t string").select(window_entropy(F.col("t")).alias("e")).first()["e"]
    assert abs(value - direct) < 1e-9


def test_odd_texts(odd_docs, no_docs):
    assert secret_spans(odd_docs).where("spans = ''").count() == odd_docs.count()
    assert secret_spans(no_docs).count() == 0
