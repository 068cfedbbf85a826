"""A staff export of awkward values, made up for the test, read back unchanged and shared with another session."""

from decimal import Decimal

from compare import rows_of

from tessera.plans import staff
from tessera.sources.files import scan_tab_separated, sink_tab_separated
from tessera.sources.tables import SCHEMAS


def test_every_value_survives_and_other_sessions_see_it(spark, tmp_path):
    names = ["", None, " lead", "trail ", "tab\there", "line\nbreak", "cr\rhere", "crlf\r\nhere", 'quo"te', '""', "back\\slash", "\\", "\\t", "'", "É你", "#x", "null"]
    rows = [(i, name, None, None, i if i % 3 else None, name) for i, name in enumerate(names)]
    rows += [(90, "Ann", "f", 3, 2**62, "big"), (91, "Bo", "m", 4, 2**62, "big"), (92, "Cy", "m", 4, 2**62, "big"), (93, "D", "m", 1, 0, "zero")]
    df, path = spark.createDataFrame(rows, SCHEMAS["staff"]), str(tmp_path / "staff")
    sink_tab_separated(df, path)
    assert rows_of(scan_tab_separated(spark, path, SCHEMAS["staff"])) == rows_of(df)
    report = staff.shared_payroll_report(spark, path)
    assert report.sparkSession is not spark
    got = {r["dept"]: tuple(r)[1:] for r in report.collect()}
    assert dict(report.dtypes)["total_salary"] == "decimal(38,0)"
    assert len(got) == len(names) + 2
    assert got["big"] == (3, Decimal(3 * 2**62), float(2**62))
    assert got["zero"] == (1, Decimal(0), 0.0)
    assert got[""] == (1, None, None) and got[None] == (1, Decimal(1), 1.0)
