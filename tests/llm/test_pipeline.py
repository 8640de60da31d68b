"""End-to-end pipeline test on a corpus that exercises every stage."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from recordflow.llm import queries
from recordflow.llm.packing import ID_TYPE
from recordflow.workspace import run_concurrently, scratch_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    generate_text,
    write_corpus,
)

ITEM = generate_text("item", 30)
FOOTER = generate_text("footer", 15)
CLEAN = [generate_text(seed, 200, line_words=20) for seed in range(8)]
WITH_FOOTER = [f"{generate_text(seed, 100)}\n{FOOTER}" for seed in ("first", "second")]
# One dropped document per stage. The near-duplicate is wrapped differently to pass line dedup.
DROPPED_BY_STAGE = {
    "quality_rules": generate_text("junk", 200).replace(" ", "$$$ "),
    "line_dedup": CLEAN[0],
    "minhash_near_dedup": replace_words(generate_text(1, 200, line_words=50), 70),
    "benchmark_decontamination": f"{generate_text('before', 80)} {ITEM} {generate_text('after', 80)}",
}
TEXTS = [*CLEAN, *WITH_FOOTER, *DROPPED_BY_STAGE.values()]
EXPECTED = dict(enumerate([*CLEAN, WITH_FOOTER[0], generate_text("second", 100)]))


def unpack_documents(pieces_df):
    tokenizer = Tokenizer.from_file(queries.vocabulary_path(queries.PACKING_TOKENIZER))
    tokens_by_doc = {}
    for piece in pieces_df.orderBy("start").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, ID_TYPE).tolist()
        )
    return {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }


def test_pipeline_drops_expected_document_per_stage_and_packs_remainder(
    spark, tmp_path, empty_corpus
):
    data_dir = write_corpus(tmp_path, [(text, "north") for text in TEXTS], [ITEM])

    def check_each_stage():
        docs_df = source_df = queries.read_corpus_table(spark, data_dir)
        remaining_ids = set(range(len(TEXTS)))
        for (name, stage), dropped_id in zip(
            corpus_pipeline.STAGES, range(len(EXPECTED), len(TEXTS))
        ):
            docs_df = scratch_table(stage(spark, docs_df, data_dir), name)
            remaining_ids.remove(dropped_id)
            rows = docs_df.collect()
            assert ({row.doc_id for row in rows}, docs_df.dtypes) == (
                remaining_ids,
                source_df.dtypes,
            ), name
            assert all(row.n_chars == len(row.text) for row in rows)
        assert (
            unpack_documents(corpus_pipeline.pack(spark, docs_df, data_dir)) == EXPECTED
        )

    def check_edge_cases():
        rows = [
            *enumerate(EDGE_CASE_TEXTS[:-2]),
            (None, CLEAN[0]),
            *[(20, CLEAN[1])] * 2,
        ]
        docs_df = make_documents_df(spark, [(*row, None) for row in rows])
        for name, stage in corpus_pipeline.STAGES:
            docs_df = scratch_table(stage(spark, docs_df, data_dir), name)
        assert unpack_documents(docs_df) == {None: CLEAN[0], 20: CLEAN[1]}

    def check_empty_corpus():
        assert corpus_pipeline.run(spark, empty_corpus).isEmpty()

    assert [name for name, _ in corpus_pipeline.STAGES] == [
        *DROPPED_BY_STAGE,
        "packing",
    ]
    run_concurrently(spark, check_each_stage, check_edge_cases, check_empty_corpus)
