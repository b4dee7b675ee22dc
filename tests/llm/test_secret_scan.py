"""Secret scan on made-up credentials, invented for these tests."""

from __future__ import annotations

import random
import re
import time
from pathlib import Path

import pyspark

from lakeacl.llm import secret_scan


def strings(rng, n):
    chars = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    syllables = ["user", "get", "name", "index", "value", "list", "set", "parse", "token", "file", "path", "count"]
    return [("".join(rng.choices(chars, k=24)), True) for _ in range(n)] + [
        ("_".join(rng.choices(syllables, k=5)), False) for _ in range(n)]


def test_markov_models_tell_held_out_strings_apart(spark):
    rng = random.Random(3)
    model = secret_scan.train(spark.createDataFrame([*strings(rng, 300), (None, True), ("", False)], "text string, random boolean"))
    held_out = strings(rng, 200)
    assert sum(bool(secret_scan.random_spans(text, [], model)) == label for text, label in held_out) >= 0.98 * len(held_out)
    key = next(text for text, label in held_out if label)
    docs = [(1, f"é {key} then get_user_name_index_value"), (1, f"é {key} then get_user_name_index_value"), (2, None), (None, "")]
    rows = secret_scan.scan(spark.createDataFrame(docs, "doc_id long, text string"), model).collect()
    assert sorted(r.spans for r in rows) == ["", "", "random:2:26", "random:2:26"]


def test_fixed_patterns(spark):
    text = ('API_KEY = "abc.def=" token: short Secret:longer1 AKIA' + "X" * 16 + " AKIA" + "X" * 15 + " " + "0f" * 12 + " " + "0f" * 11 + "0")
    model = secret_scan.train(spark.createDataFrame([], "text string, random boolean"))
    row = secret_scan.scan(spark.createDataFrame([(7, text)], "doc_id long, text string"), model).first()
    assert (row.n_assign, row.n_access, row.n_hex) == (2, 1, 1)
    found = [(s.split(":")[0], text[int(s.split(":")[1]):int(s.split(":")[2])]) for s in row.base.split(",")]
    assert found == [("assign", 'API_KEY = "abc.def='), ("assign", "Secret:longer1"), ("access", "AKIA" + "X" * 16), ("hex", "0f" * 12)]
    assert secret_scan.scan(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0


def test_random_strings_joined_to_other_text(spark):
    rng = random.Random(5)
    model = secret_scan.train(spark.createDataFrame(strings(rng, 300), "text string, random boolean"))
    keys = [text for text, label in strings(rng, 100) if label]
    path, found = "get/user/name/index/value/list/parse/file/path/count/", 0
    for key in keys:
        text = f"{path}{key}/user_name_index_value_list"
        found += any(a <= len(path) and b >= len(path) + len(key) for a, _, b in secret_scan.random_spans(text, [], model))
    assert found >= 0.95 * len(keys)
    assert secret_scan.random_spans(path * 3, [], model) == []
    text = "0f" * 12 + "/" + keys[0]  # a second made-up secret in the run of a fixed pattern
    assert [text[a:b].strip("/") for a, _, b in secret_scan.random_spans(text, secret_scan.base_spans(text), model)] == [keys[0]]


def test_names_and_paths_are_no_secrets(spark):
    texts = ["Some ordinary words of a made-up text about international relationships", "password = made-up-value-123", None]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    model = secret_scan.train(secret_scan.labelled_strings(docs))
    root = Path(pyspark.__file__).parent
    files = [path for path in root.glob("*/*.py")]
    names = {name for path in files for name in re.findall(r"[A-Za-z_][A-Za-z0-9_]{15,}", path.read_text(encoding="utf-8"))}
    names = {name for name in names if not re.search("[0-9]{2}", name)} | {f"pyspark/{path.relative_to(root).with_suffix('')}" for path in files}
    flagged = [name for name in names if secret_scan.random_spans(name, [], model)]
    assert len(names) > 1000 and len(flagged) < 0.01 * len(names), flagged
    keys = secret_scan.generated_strings(200, seed=1)
    keys = [key for key in keys if len(key) >= 20]
    assert sum(bool(secret_scan.random_spans(key, [], model)) for key in keys) > 0.95 * len(keys)


def test_time_grows_with_the_text(spark):
    model = secret_scan.train(spark.createDataFrame(strings(random.Random(7), 300), "text string, random boolean"))
    keys = [text for text, label in strings(random.Random(8), 1000) if label]
    for text in (" ".join(f"password=made-up-{k}" for k in range(200_000)), "/user/name/".join(keys * 100)):
        started = time.monotonic()
        base = secret_scan.base_spans(text)
        found = secret_scan.random_spans(text, base, model)
        assert max(len(base), len(found)) > 90_000 and time.monotonic() - started < 30
