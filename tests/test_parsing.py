"""Text inputs: catalog lines, rating drops, log payloads and exported lists.

All rows here are made up for the tests.
"""

from ratewise.sources import catalog, rating_lines, rating_log


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_catalog_lines(spark):
    lines = _lines(spark, [
        "\ufeff14^A^1^X^u^c^t",
        "10^ 茶杯 ^1,2^X1^u.jpg^home|cups^red\r",
        '11^"Mug ""XL"""^1^X2^u.jpg^home^big',
        "12^Pen^1^X3^u.jpg^office^",
        "15^\u3000A\u3000^1^X^u^c^t^extra",
        "  16 ^B^1^X^u^c^t",
        "13^Pen", "x^Pen^1^X^u^c^t", "", "2147483648^a^b^c^d^e^f", "^^^^^^",
    ])
    got = sorted(tuple(r) for r in catalog.parse_catalog(lines).collect())
    assert got == sorted([
        (14, "A", "u", "c", "t"),
        (10, "茶杯", "u.jpg", "home|cups", "red"),
        (11, '"Mug ""XL"""', "u.jpg", "home", "big"),
        (12, "Pen", "u.jpg", "office", ""),
        (15, "\u3000A\u3000", "u", "c", "t"),
        (16, "B", "u", "c", "t"),
    ])
    rejected = sorted(tuple(r) for r in catalog.catalog_quarantine(lines).collect())
    assert rejected == sorted([("13^Pen", "fields"), ("x^Pen^1^X^u^c^t", "id"), ("", "fields"),
                               ("2147483648^a^b^c^d^e^f", "id"), ("^^^^^^", "id")])


def test_rating_lines_reasons(spark):
    lines = _lines(spark, [
        "1,10,5.0,1706745599", " 2 , 10 , 3.0 , 1706745600 ,extra", "user,product,score,ts", "",
        "   ", "1,2,3", "u1,2,3.0,4", "1,x,3.0,4", "1,2,NaN,4", "1,2,,4", "1,2,Infinity,4",
        "1,2,3.0,1706745600000", "+3,-4,4.5,0",
    ])
    valid = sorted(tuple(r) for r in rating_lines.parse_rating_lines(lines).collect())
    assert valid == [(1, 10, 5.0, 1706745599), (2, 10, 3.0, 1706745600), (3, -4, 4.5, 0)]
    reasons = dict((r.value, r.reason) for r in rating_lines.rating_line_quarantine(lines).collect())
    assert reasons == {"user,product,score,ts": "user", "": "empty", "   ": "empty", "1,2,3": "fields",
                       "u1,2,3.0,4": "user", "1,x,3.0,4": "product", "1,2,NaN,4": "score",
                       "1,2,,4": "score", "1,2,Infinity,4": "score", "1,2,3.0,1706745600000": "ts"}


def test_log_payloads(spark):
    log = spark.createDataFrame([
        (1, "INFO PRODUCT_RATING_PREFIX: 7|1|5.0|400"),
        (2, "PRODUCT_RATING_PREFIX:aPRODUCT_RATING_PREFIX:b"),
        (3, "INFO page view"),
        (4, "INFO PRODUCT_RATING_PREFIX:"),
        (5, "config PRODUCT_RATING_PREFIX=on"),
        (6, "x PRODUCT_RATING_PREFIX: 8 | 2 | 4.0 | 500 |mobile"),
        (7, "x PRODUCT_RATING_PREFIX:8|2|five|500"),
    ], "seq long, value string")
    payloads = sorted(tuple(r) for r in rating_log.extract_rating_payloads(log).collect())
    assert payloads == [(1, "7|1|5.0|400"), (2, "a"), (6, "8 | 2 | 4.0 | 500 |mobile"), (7, "8|2|five|500")]
    events = sorted(tuple(r) for r in rating_log.parse_rating_events(log).collect())
    assert events == [(1, 7, 1, 5.0, 400), (6, 8, 2, 4.0, 500)]
    rejected = sorted(tuple(r) for r in rating_log.payload_quarantine(log).collect())
    assert rejected == [(2, "a", "fields"), (4, "", "empty"), (7, "8|2|five|500", "score")]
