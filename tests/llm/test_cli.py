import pytest
from pyspark.errors import AnalysisException

from isotherm.llm.cli import main
from tests.llm.corpus import column, make_documents_df


def test_job_writes_output_and_fails_if_path_exists(spark, tmp_path):
    make_documents_df(spark, ["hello world", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    argv = [
        "count-tokens",
        "--data",
        str(tmp_path),
        "--output",
        str(tmp_path / "counts"),
    ]
    main(argv)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(argv)
    assert column(spark.read.parquet(argv[-1]), "n_tokens") == [2, 0]
