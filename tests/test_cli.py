"""Test the command-line interface."""

from broadsheet import cli
from broadsheet.sources.tables import table_path


def parse(command_line: str) -> dict:
    return vars(cli.build_parser().parse_args(command_line.split()))


def test_dry_run_prints_summary(spark, awkward_site, capsys):
    inputs = [table_path(awkward_site, name) for name in ("page_views", "article_meta")]
    cli.main(["prepare-events", *inputs])
    assert "|train|" in capsys.readouterr().out
