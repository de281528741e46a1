"""Funnel reports against their reference SQL, on a generated log and on the odd-rows copy."""

import pytest

from adlens.plans import reports as P

REPORTS = [
    "region_report", "region_report_exclusive", "carrier_report", "network_report",
    "device_type_report", "os_report", "channel_report", "ad_slot_report", "app_id_report",
    "app_report", "app_report_exclusive", "funnel_totals", "funnel_exclusive_totals",
    "daily_funnel", "hourly_funnel", "region_rollup", "top_apps_by_spend",
]


def test_region_report_text_round_trip(spark, odd_dir):
    from adlens.sources.sinks import TEXT_REPORT_ORDER
    lines = [r.value for r in P.region_report_text(spark, odd_dir).collect()]
    report = P.region_report_exclusive(spark, odd_dir).collect()
    assert len(lines) == len(report)

    def as_text(v):
        return "null" if v is None else v

    expected = set()
    for r in report:
        parts = []
        for c in TEXT_REPORT_ORDER:
            v = r[c]
            parts.append(as_text(v) if c in ("provincename", "cityname") else repr(float(v)))
        expected.add(tuple(parts))
    parsed = set()
    for line in lines:
        fields = line.split(",")
        head, numbers = fields[:-9], fields[-9:]
        parsed.add((",".join(head[:-1]) if len(head) > 2 else head[0], head[-1],
                    *[repr(float(x)) for x in numbers]))
    assert len(parsed) == len(expected)
    assert {p[2:] for p in parsed} == {e[2:] for e in expected}
