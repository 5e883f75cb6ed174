"""The whole corpus pipeline and the corpus jobs on a few made-up documents."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

import corpus_pipeline
from blendwatch.llm import jobs
from blendwatch.llm.tokens import encoder


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(n))


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    item = f"{prose(1, 14)}. {prose(2, 10)}."
    address = "first.last@mail.example.com"
    texts = [prose(10, 200), prose(10, 199) + " changed", "Это предложение на русском языке, и оно здесь одно", f"{prose(11, 90)} {item} {prose(12, 90)}",
             f"{prose(13, 40)} {address} {prose(14, 40)}", None, "", prose(15, 3000), f"{prose(16, 30)}\n{prose(10, 60)}"]
    rows = [(i, x, "aa" if i != 2 else None, "web", len(x or "")) for i, x in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, texts, address


def test_each_stage_does_its_work(spark, folder):
    path, texts, address = folder
    pieces = corpus_pipeline.run(spark, path).collect()
    # Gone: a near copy, a text in no known language, a leaked item, and texts without a word.
    assert {r.doc_id for r in pieces} == {0, 4, 7, 8}
    one = encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = {i: texts[i].replace(address, "[EMAIL]") for i in (0, 4, 7, 8)}
    for i, text in expected.items():
        own = [r for r in pieces if r.doc_id == i]
        tokens = len(one.tokenizer.encode(text, add_special_tokens=False).ids) + 1
        assert {r.doc_tokens for r in own} == {tokens} and sum(r.length for r in own) == tokens


def test_jobs_return_digests_of_whole_texts(spark, folder):
    path, texts, address = folder
    at = texts[4].index(address)
    span = f"email:{at}:{at + len(address)}"
    found = {r.doc_id: r for r in jobs.personal_data(spark, path).collect()}
    assert (found[4].n_email, found[4].base_sha256, found[4].spans) == (1, sha(span), span)
    assert (found[0].n_email, found[0].base_sha256, found[0].spans) == (0, sha(""), "")
    left = {r.doc_id: r for r in jobs.repeated_passages(spark, path).collect()}
    assert (left[1].n_removed, left[1].kept_sha256) == (199, sha("changed"))
    assert (left[8].n_removed, left[8].kept_sha256) == (60, sha(prose(16, 30)))
    assert left[5].kept_sha256 == left[6].kept_sha256 == sha("")
    assert len(jobs.languages(spark, path).collect()) == len(jobs.token_counts(spark, path).collect()) == len(texts)
    lines = {r.doc_id: r for r in jobs.repeated_lines(spark, path).collect()}
    assert all(lines[i].kept_sha256 == sha(x or "") and lines[i].n_lines == (x or "").count("\n") + 1 for i, x in enumerate(texts))
    infilled = {r.doc_id: r for r in jobs.infilling_texts(spark, path).collect()}
    assert all(infilled[i].restored_sha256 == sha(x or "") for i, x in enumerate(texts))
