"""Test the pipeline stages on synthetic cases. The insults and the credential are fake."""

import hashlib
import re
from collections import Counter

import pytest

import corpus_pipeline
from gaugeline.llm import plans
from gaugeline.session import materialize
from tests.llm.made_up import INSULTS, make_documents_from_rows, generate_text

pytestmark = pytest.mark.slow


def collect_stage_results(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, data_dir))
    return results


def test_each_stage_processes_previous_stage_output(spark, labelled):
    secret = hashlib.sha1(b"made up").hexdigest()
    rows = [
        (n, generate_text(f"clean {n}"), "hot" if n < 160 else "small")
        for n in range(200)
    ]
    rows += [
        (200, f"{generate_text(200, 30)} {' and '.join(INSULTS)}", "small"),
        (201, rows[7][1].replace(" ", "\t"), "small"),
        (202, f"{generate_text(202)} token={secret}", "small"),
    ]
    docs = make_documents_from_rows(spark, rows)
    results = collect_stage_results(spark, docs, labelled)
    rows_by_stage = {
        name: {row.doc_id: row for row in result.collect()}
        for name, result in results.items()
    }

    assert all(result.dtypes == docs.dtypes for result in list(results.values())[:-1])
    assert rows_by_stage["toxicity"].keys() == {*range(200), 201, 202}
    assert (
        rows_by_stage["simhash_dedup"].keys()
        == rows_by_stage["secret_scan"].keys()
        == {*range(200), 202}
    )
    assert rows_by_stage["secret_scan"][202].text.endswith("token=[REDACTED]")
    source_counts = Counter(
        row.source for row in rows_by_stage["source_mixing"].values()
    )
    assert source_counts["small"] == 41 and source_counts["hot"] == pytest.approx(
        2 * 44, abs=8
    )
    assert rows_by_stage["packing"].keys() == rows_by_stage["source_mixing"].keys()


def test_edge_case_rows_pass_through_with_schema_preserved(spark, odd, labelled):
    results = collect_stage_results(spark, odd, labelled)
    assert results["source_mixing"].dtypes == odd.dtypes
    assert {row.doc_id for row in results["packing"].collect()} == {1, 4, None, -5, 6}


def test_empty_tables_produce_no_sequences(spark, labelled, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{labelled}/{name}").limit(0).write.parquet(
            str(tmp_path / name)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "plan", [plans.source_mixing, plans.secret_scan, plans.license_scan]
)
def test_plan_needs_no_python_worker_and_no_cross_join(
    spark, corpus, plan, monkeypatch, capsys
):
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: df.explain() or original_write(df))
    )
    plan(spark, corpus).explain()
    explain_output = capsys.readouterr().out
    assert not re.findall(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", explain_output
    )
