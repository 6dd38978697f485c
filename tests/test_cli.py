"""Test the CLI end to end, from an empty directory to a report. The seed data is synthetic."""

import csv
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.comparing import collect_sorted_rows
from tillbook.cli import JOBS, main
from tillbook.schema import CUSTOMERS, ORDERS
from tillbook.sources.store import Store


def records(folder):
    for file in folder.glob("*.csv"):
        yield from csv.DictReader(file.read_text().splitlines())


def test_builds_report_from_seed_data_and_generated_feeds(spark, tmp_path, capsys):
    feeds_dir = tmp_path / "feeds"
    store_dir = tmp_path / "store"
    report_path = tmp_path / "report.csv"
    (tmp_path / "customers.csv").write_text(
        "name,email\nAnn,a@x.example\nBo,b@x.example\n"
    )
    (tmp_path / "orders.csv").write_text("customer_id,total_amount\n2,9.99\n")

    main(["init", str(store_dir), "--opening-data", str(tmp_path)])
    main(["generate", str(feeds_dir), "--orders-from", "16"])
    main(["load", str(feeds_dir), str(store_dir), "--no-multiline"])
    main(["compact", str(store_dir)])
    main(["report", str(store_dir), str(report_path), "--time-zone", "+05:00"])

    store = Store(spark, str(store_dir))
    assert not (store_dir / "rejects").exists()
    assert (store.highest_id(CUSTOMERS), len(store.folders(CUSTOMERS))) == (302, 1)
    orders = collect_sorted_rows(
        store.read(ORDERS), "id", "customer_id", "status", "total_amount"
    )
    assert (len(orders), orders[0]) == (501, (1, 2, "pending", Decimal("9.99")))

    status_by_order = {
        order["id"]: order["status"] for order in records(feeds_dir / "orders_raw.csv")
    }
    assert sorted(map(int, status_by_order)) == list(range(16, 516))
    category_by_product = {
        row["id"]: row["category"] for row in records(feeds_dir / "products_raw.csv")
    }
    revenue = Counter()
    for item in records(feeds_dir / "order_items_raw.csv"):
        if status_by_order[item["order_id"]] != "cancelled":
            gross = int(item["quantity"]) * Decimal(item["unit_price"])
            net = gross * (1 - Decimal(item["discount_percentage"]) / 100)
            revenue[category_by_product[item["product_id"]]] += net
    cent = Decimal("0.01")
    expected_lines = [
        f"{name},{net.quantize(cent, ROUND_HALF_UP)}"
        for name, net in revenue.most_common()
    ]
    report_lines = report_path.read_text().splitlines()
    assert report_lines[:8] == [
        "# Revenue by Category",
        "category,total_revenue",
        *expected_lines,
        "",
    ]
    assert " 19:00:00+00:00," in report_lines[-2]
    assert f"Wrote {len(report_lines) - 4 * 3} rows" in capsys.readouterr().out


def test_run_accepts_job_parameters_and_persists_outputs(spark, make_shop, tmp_path):
    orders = [{"status": status} for status in ("cancelled", "delivered")]
    shop = make_shop(
        stored_customers=[{}],
        stored_products=[{}],
        stored_orders=orders
        + [{**order, "order_date": "2026-05-01"} for order in orders],
        stored_order_items=[{"order_id": 2}],
    )
    result_dir, model_dir, report_dir = (
        str(tmp_path / name) for name in ("result", "model", "report")
    )
    main(
        [
            "run",
            "receivables_ageing",
            shop,
            "--set",
            "closing=2026-01-20",
            "--output",
            result_dir,
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(result_dir), "due_0_30", "due_over_90"
    ) == [(10, 0)]
    main(["run", "predict_order_cancellation", shop, "--output-dir", model_dir])
    assert {"model", "quality.json"} <= {
        path.name for path in (tmp_path / "model").iterdir()
    }
    main(["run", "sales_report_export", shop, "--output-dir", report_dir])
    assert list(tmp_path.glob("report/*/sales_report.csv"))
    with pytest.raises(SystemExit, match="closing"):
        main(["run", "receivables_ageing", shop, "--set", "opening=2026-01-20"])


def test_unknown_job_exits_and_lists_available_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "anywhere"])
    message = capsys.readouterr().err
    assert all(name in message for name in JOBS)
