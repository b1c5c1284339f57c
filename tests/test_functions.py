"""Edge-case tests for column functions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, explode, lit

from chartspark.functions.clinical import numeric_reading
from chartspark.functions.clock import clock_text, strict_date
from chartspark.functions.log_lines import logged_at, stream_of
from chartspark.functions.text import has_content, strip_white_space, words
from tests.support.tables import settings

# The malformed values are synthetic test data.
CASES = {
    clock_text: {
        "8:30": "08:30:00",
        " 23:59:59 ": "23:59:59",
        "0:00:01": "00:00:01",
        **dict.fromkeys(
            [None, "", "8", "7:5", "24:00", "08.30", "008:30", "8:30\n", "٨:٣٠"]
        ),
    },
    strict_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            ["2026-02-30", "2026-3-1", " 2026-01-05", "2026-01-05\n", "0000-01-01"]
        ),
    },
    numeric_reading: {
        " 36,5 ": Decimal("36.50"),
        "000007": Decimal(7),
        **dict.fromkeys(["1.234", "1234567", "-1", "1e2", "36.", "80\n", "baik"]),
    },
    logged_at: {
        "[2026-03-08T02:30:00.123Z]x": datetime(2026, 3, 8, 2, 30, 0, 123000),
        "[2026-09-07T24:00:00.000Z]": None,
        "[2026-09-07T23:59:60.000Z]": None,
        "\n[2026-09-07T09:15:03.123Z]": None,
    },
    stream_of: {
        "api.out.log": "stdout",
        "api.err-1.log": "stderr",
        "api.v2.out.log": None,
    },
    has_content: {None: None, "": False, " - ": False, "\t": True, "--": True},
    strip_white_space: {"\t obat\r\n": "obat", "\u00a0obat": "\u00a0obat"},
    words: {
        "Demam 38,5°C;nyeri": ["demam", "38", "5", "c", "nyeri"],
        "Kaki İbu": ["aki", "bu"],
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_results_are_independent_of_ansi_mode_and_time_zone(spark, function, ansi):
    # In EST5EDT, 02:30 on 8 March 2026 falls in the daylight saving time gap.
    with settings(
        spark, {"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": "EST5EDT"}
    ):
        input_df = spark.range(1).select(
            explode(lit(list(CASES[function]))).alias("text")
        )
        assert (
            dict(input_df.select("text", function(col("text"))).collect())
            == CASES[function]
        )
