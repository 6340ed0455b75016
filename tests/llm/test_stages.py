import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col, length, lit

from tests.llm.samples import make_documents_df
from transferlens.llm.stages import publish_stages


def long_ones(spark, docs, data_dir):
    return docs.where("n_chars > 3")


def ids(spark, docs, data_dir):
    return docs.select("doc_id")


def breaks_while_writing(spark, docs, data_dir):
    return docs.where(assert_true(col("doc_id") < 0, lit("stopped")).isNull())


def write_documents(spark, data_dir, texts):
    make_documents_df(spark, texts).withColumn("n_chars", length("text")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


def test_failed_job_resumes_after_last_completed_stage(spark, tmp_path):
    data_dir = write_documents(spark, tmp_path, [None, "one", "three", "eleven"])
    output_dir = tmp_path / "out"
    with pytest.raises(SparkRuntimeException, match="stopped"):
        publish_stages(
            spark,
            [("long", long_ones), ("ids", breaks_while_writing)],
            data_dir,
            str(output_dir),
        )
    assert [stage_dir.name for stage_dir in output_dir.iterdir()] == ["1_long"]

    reports = publish_stages(
        spark, [("long", breaks_while_writing), ("ids", ids)], data_dir, str(output_dir)
    )
    assert [(report.rows, report.chars, report.reused) for report in reports] == [
        (2, 11, True),
        (2, None, False),
    ]
    assert sorted(spark.read.parquet(reports[-1].path).collect()) == [(2,), (3,)]


def test_handles_empty_stage_output(spark, tmp_path):
    data_dir = write_documents(spark, tmp_path, ["one"])
    reports = publish_stages(
        spark, [("long", long_ones), ("ids", ids)], data_dir, f"{tmp_path}/out"
    )
    assert [(report.stage, report.rows) for report in reports] == [
        ("long", 0),
        ("ids", 0),
    ]
