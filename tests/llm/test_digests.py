"""Queries over whole corpus folders: columns, hashes and odd or empty tables."""

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

import plain

import corpus_pipeline
from lakeshift.llm import digests
from lakeshift.llm.text import read_corpus

_COLUMNS = {
    digests.tokens: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    digests.nearest_vectors: "query_id bigint, rank int, vec_id bigint, score bigint",
    digests.kept_lines: "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    digests.personal_data: "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string",
    digests.shards: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    digests.mixture: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, source string, due array<double>",
    digests.page_texts: "page_id bigint, url string, text string, n_chars bigint",
    digests.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    digests.near_duplicates: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    digests.quality_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                              "n_repeat_words bigint, base_failed boolean, kept boolean",
    digests.whitened_vectors: "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double",
    digests.ranked_documents: "item_id bigint, rank int, doc_id bigint, score bigint",
    digests.exact_copies: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
}


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r.doc_id: r.text for r in read_corpus(spark, odd, "documents").collect()}


@pytest.fixture(scope="module")
def empty(spark, odd, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "embeddings", "pages", "benchmark", "labels"):
        read_corpus(spark, odd, name).limit(0).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("query", _COLUMNS, ids=lambda q: q.__name__)
def test_columns_and_empty_tables(spark, empty, query):
    result = query(spark, empty)
    assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in result.schema) == _COLUMNS[query]
    assert result.count() == 0


def _rows(result):
    return {r[0]: tuple(r)[1:] for r in result.collect()}


def test_tokens(spark, odd, texts):
    from tokenizers import Tokenizer
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for doc, (n, ids, decoded) in _rows(digests.tokens(spark, odd)).items():
        known = own.encode(texts[doc] or "", add_special_tokens=False).ids
        assert (n, ids, decoded) == (len(known), plain.sha(" ".join(map(str, known))), plain.sha(own.decode(known, skip_special_tokens=False)))


def test_lines(spark, odd, texts):
    assert _rows(digests.kept_lines(spark, odd)) == plain.kept_lines([*texts.items()])


def test_personal_data(spark, odd, texts):
    for doc, (*counts, base, spans) in _rows(digests.personal_data(spark, odd)).items():
        found = plain.base_spans(texts[doc])
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in found]
        assert counts == [sum(f[2] == kind for f in found) for kind in ("email", "ip", "card", "phone")]
        assert base == plain.sha(",".join(listed)) and {*listed} <= {*spans.split(",")} | {""}


def test_shards(spark, odd, texts):
    rows = _rows(digests.shards(spark, odd))
    assert {doc: r[:3] for doc, r in rows.items()} == {doc: (len((t or "").encode()) + 8, plain.crc32(t), "bytes") for doc, t in texts.items()}
    sizes = [sum(r[0] for r in rows.values() if r[3] == shard) for shard in range(24)]
    assert max(sizes) - min(sizes) <= 2 * max(r[0] for r in rows.values())


def test_toxicity_is_learned(spark, odd):
    labels = {r.doc_id: r.toxic for r in read_corpus(spark, odd, "labels").collect() if r.toxic is not None}
    scores = [(predicted, labels[doc]) for doc, (held_out, _, predicted) in _rows(digests.toxicity_scores(spark, odd)).items() if held_out and doc in labels]
    assert sum(p == label for p, label in scores) >= 0.9 * len(scores) > 0


def test_near_duplicates(spark, odd, texts):
    got = _rows(digests.near_duplicates(spark, odd))
    assert got == {doc: (n, group, doc == group) for doc, (n, group) in plain.near_duplicate_groups([*texts.items()]).items()}


def test_quality(spark, odd, texts):
    for doc, (*measured, failed, kept) in _rows(digests.quality_verdicts(spark, odd)).items():
        n_words, *_, repeated = own = plain.quality(texts[doc])
        assert tuple(measured) == own and failed == (n_words < 20 or 100 * repeated > 30 * n_words) and not (failed and kept)


def test_pipeline(spark, odd, empty, texts):
    tokens = corpus_pipeline.run(spark, odd).collect()
    assert sorted(r.position for r in tokens) == list(range(len(tokens))) and {r.doc_id for r in tokens} <= {*texts}
    assert all(len(r.ids) == r.n_tokens for r in tokens) and len({r.doc_id for r in tokens}) > len(texts) / 3
    assert corpus_pipeline.run(spark, empty).count() == 0
