"""End-to-end pipeline tests on sample data with injected edge cases. The token is a fake secret."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from salesops.llm.secret_scan import REDACTED
from salesops.sources.scratch import materialize
from tests.support import values

TOKEN = "9d41c0be77a2f6135e8b04c9d2aa71f3b6e5c808"
NULL, EMPTY, FOREIGN, ORIGINAL, COPY, REWRAPPED, LEAKY = range(9000, 9007)


def write_documents(folder, texts, base_table):
    injected_rows = [
        {"doc_id": doc_id, "text": text, "lang": None} for doc_id, text in texts
    ]
    table = pa.concat_tables(
        [base_table, pa.Table.from_pylist(injected_rows, base_table.schema)]
    )
    pq.write_table(
        table.append_column("accepted", table["doc_id"]), folder / "documents.parquet"
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(
    spark, sample_data, tmp_path, monkeypatch
):
    base_table = pq.read_table(sample_data / "sf0.001" / "documents.parquet")
    english = [row["text"] for row in base_table.to_pylist() if row["lang"] == "en"]
    words = random.Random(9).choices(
        [w for w in " ".join(english).split() if w.isalpha()], k=260
    )
    original = " ".join(words[:200])
    unique_text = " ".join(words[200:230])
    injected_rows = [
        (NULL, None),
        (EMPTY, ""),
        (FOREIGN, "Это текст на языке, которого нет среди помеченных документов."),
        (ORIGINAL, original),
        (COPY, original),
        (REWRAPPED, "\n".join(" ".join(words[i : i + 20]) for i in range(0, 200, 20))),
        *[(LEAKY, f'{original}\n{unique_text} token = "{TOKEN}"')] * 2,
        (None, " ".join(words[230:])),
    ]
    stage_outputs = {}

    def capture_output(name, stage):
        def run(spark, docs, sf_dir):
            stage_outputs[name] = materialize(stage(spark, docs, sf_dir))
            return stage_outputs[name]

        return name, run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [capture_output(*s) for s in corpus_pipeline.STAGES]
    )
    packed_df = corpus_pipeline.run(
        spark, write_documents(tmp_path, injected_rows, base_table)
    )

    del stage_outputs["packing"]
    assert all(
        docs.columns == base_table.column_names for docs in stage_outputs.values()
    )
    ids_by_stage = {
        name: set(values(docs, "doc_id")) for name, docs in stage_outputs.items()
    }
    remaining_injected_ids = [
        ids.intersection(range(NULL, LEAKY + 1)) for ids in ids_by_stage.values()
    ]
    assert remaining_injected_ids[:3] == [
        {ORIGINAL, COPY, REWRAPPED, LEAKY},
        {ORIGINAL, REWRAPPED, LEAKY},
        {ORIGINAL, LEAKY},
    ]
    assert ids_by_stage["language_id"] > set(base_table["doc_id"].to_pylist())
    assert (
        ids_by_stage["near_duplicates"]
        == ids_by_stage["secret_scan"]
        == set(values(packed_df, "doc_id"))
    )
    assert (
        len(ids_by_stage["secret_scan"]) > 0.85 * len(base_table)
        and None in ids_by_stage["secret_scan"]
    )
    redacted = f'{unique_text} token = "{REDACTED}"'
    redacted_df = stage_outputs["secret_scan"].where(f"doc_id = {LEAKY}")
    assert (
        values(redacted_df, "text", "n_chars", "lang")
        == [(redacted, len(redacted), "en")] * 2
    )


def test_empty_corpus_passes_through_all_stages(spark, sample_data, tmp_path):
    base_table = pq.read_table(sample_data / "sf0.001" / "documents.parquet").slice(
        0, 0
    )
    assert corpus_pipeline.run(
        spark, write_documents(tmp_path, [], base_table)
    ).isEmpty()
