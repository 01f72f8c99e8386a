"""Tests for each stage of the corpus pipeline. The credential used here is fake."""

from collections import Counter

import numpy as np

import corpus_pipeline
from tests.llm import corpus


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    labels = corpus.read_sample_rows("labels", ("doc_id", "quality", "toxic"))
    benchmark = corpus.read_sample_rows("benchmark", ("item_id", "text"))
    sample_docs = dict(corpus.read_sample_rows())
    high_quality_texts = [
        sample_docs[doc_id]
        for doc_id, quality, _ in labels
        if quality and len(sample_docs[doc_id]) > 3_000
    ]
    unseen_texts = [
        " ".join(reversed(text.split())) for text in dict.fromkeys(high_quality_texts)
    ]
    injected_docs = {
        8000: unseen_texts[0],
        8001: "spam!! " * 300,
        8002: unseen_texts[0] + " and more",
        8003: f"{unseen_texts[1]} {benchmark[0][1]}",
        8004: f"{unseen_texts[2]} password=madeup123 end",
    }
    rows = [
        *sample_docs.items(),
        *injected_docs.items(),
        (8000, unseen_texts[0]),
        (None, unseen_texts[3]),
        *corpus.make_edge_case_rows(),
    ]
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run(spark, docs_df, corpus_dir):
            assert docs_df.columns == [
                "doc_id",
                "text",
                "n_chars",
                *corpus.CONFLICTING_COLUMNS,
            ]
            stage_inputs[name] = docs_df.collect()
            return stage(spark, docs_df, corpus_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    chunks = corpus_pipeline.run(
        spark, corpus.write_corpus(tmp_path, rows, labels, benchmark)
    ).collect()

    def get_injected_ids(stage):
        return sorted(
            row.doc_id for row in stage_inputs[stage] if row.doc_id in injected_docs
        )

    assert get_injected_ids("near_duplicates") == [8000, 8000, 8002, 8003, 8004]
    assert get_injected_ids("decontamination") == [8000, 8003, 8004]
    assert get_injected_ids("secrets") == get_injected_ids("packing") == [8000, 8004]
    accepted_ids = {row.doc_id for row in stage_inputs["near_duplicates"]}
    assert (
        sum((doc_id in accepted_ids) != bool(quality) for doc_id, quality, _ in labels)
        <= 3
    )

    final_docs = {row.doc_id: row for row in stage_inputs["packing"]}
    assert final_docs[8000].text == unseen_texts[0] and None in final_docs
    assert final_docs[8004].text.endswith(" password=[REDACTED] end")
    assert final_docs[8004].n_chars == len(final_docs[8004].text)
    token_bytes = b"".join(
        chunk.ids for chunk in sorted(c for c in chunks if c.doc_id == 8004)
    )
    assert np.frombuffer(token_bytes, "<u4").tolist() == corpus.reference_token_ids(
        final_docs[8004].text, 1
    )
    assert Counter(
        (chunk.doc_id, chunk.doc_tokens) for chunk in chunks if chunk.start == 0
    ) == Counter(
        (row.doc_id, len(corpus.reference_token_ids(row.text, 1)))
        for row in stage_inputs["packing"]
    )


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, corpus.write_corpus(tmp_path, [])).collect() == []
