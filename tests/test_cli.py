from datetime import date
from decimal import Decimal

import pytest

from hopledger.cli import build_parser, main
from hopledger.jobs import JOBS
from hopledger.sources.releases import read_published
from tests.support.datasets import collect_rows


@pytest.mark.parametrize(
    "command, name, value",
    [
        ("stock_cover --today 2026-03-29", "today", date(2026, 3, 29)),
        ("price_ladder --exchange-rate 91.2", "exchange_rate", Decimal("91.2")),
        ("settle_payments --no-copy-tables", "copy_tables", False),
        ("generate_sales --count 12", "count", 12),
        (
            "profile_columns --table-names beer partner",
            "table_names",
            ["beer", "partner"],
        ),
        ('purge_above_thresholds --thresholds {"beer":2}', "thresholds", {"beer": 2}),
    ],
)
def test_options_are_parsed_as_job_parameter_types(command, name, value):
    assert (
        getattr(build_parser().parse_args([*command.split(), "--input", "data"]), name)
        == value
    )


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_report_is_printed_or_published(spark, dataset, out, capsys):
    command = [
        "price_ladder",
        "--input",
        str(dataset(beer=[dict(last_price_usd=2)])),
        "--exchange-rate",
        "50",
    ]
    main(command)
    assert "130.00" in capsys.readouterr().out
    main([*command, "--output", out])
    assert collect_rows(
        read_published(spark, out, "price_ladder"), "wholesale_rub"
    ) == [(130,)]


def test_output_dir_is_passed_to_jobs_that_write_tables(spark, dataset, out):
    main(
        [
            "plan_instalments",
            "--input",
            str(dataset(contract=[dict(total_amount_usd=10)])),
            "--output",
            out,
        ]
    )
    assert read_published(spark, out, "plan_item").count() == 2
