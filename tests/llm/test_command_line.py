"""Test the CLI for running individual operators, using the shared test Spark session."""

from sirenway.llm.__main__ import main
from tests.llm.corpus import documents


def test_prints_or_saves_result(spark, tmp_path, capsys):
    documents(spark, [(1, "two words")]).write.parquet(f"{tmp_path}/documents.parquet")
    main(["token_trees", f"--data={tmp_path}"])
    assert "two words" in capsys.readouterr().out
    main(["token_trees", f"--data={tmp_path}", f"--save-as={tmp_path}/trees"])
    assert spark.read.parquet(f"{tmp_path}/trees").first().n_tokens == 2
