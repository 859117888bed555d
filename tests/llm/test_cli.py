"""Tests for the corpus operator CLI."""

from pathlib import Path

from hourcast.llm import cli
from hourcast.llm.queries import BYTE_TOKENIZER
from hourcast.llm.tokenizing import tokenizer_path
from tests.llm.corpus import make_df, random_text
from tests.outcomes import listed


def test_commands_can_be_chained(spark, tmp_path):
    raw_dir, filtered_dir, encoded_dir, decoded_dir = (
        str(tmp_path / name) for name in ("raw", "good", "ids", "texts")
    )
    rows = [(1, random_text(1), "a"), (2, "too short", "a"), (3, random_text(3), "b")]
    make_df(spark, rows, "doc_id long, text string, site string").write.parquet(raw_dir)
    cli.main(["filter-quality", raw_dir, filtered_dir, "--host", "site"], spark)
    cli.main(
        ["encode", filtered_dir, tokenizer_path(BYTE_TOKENIZER), encoded_dir], spark
    )
    cli.main(
        ["decode", encoded_dir, tokenizer_path(BYTE_TOKENIZER), decoded_dir], spark
    )
    assert listed(spark.read.parquet(decoded_dir), "doc_id", "decoded") == [
        (1, random_text(1)),
        (3, random_text(3)),
    ]


def test_readme_lists_every_command():
    readme = (Path(__file__).parents[2] / "README.md").read_text()
    assert [name for name in cli.COMMANDS if f"`{name}`" not in readme] == []
