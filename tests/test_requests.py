"""Request validation and ID cleaning against the model, plus literal cases."""


from citespark.functions.dates import clean_date_text
from citespark.functions.ids import clean_email, clean_id


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "x string").select(expr("x").alias("y")).first().y


def test_literal_dates(spark):
    cases = {"2020-1-5": "2020/01/05", "2020.01.05": "2020/01/05", "20200105": "2020/01/05",
             "2020/04/31": None, "2020/13/01": None, "0000/01/01": None, "2020/02/29": "2020/02/29",
             "2021/02/29": None, " 2020/01/05": None, "": None, None: None}
    for k, v in cases.items():
        assert _one(spark, clean_date_text, k) == v, k


def test_literal_ids_and_emails(spark):
    ids = {"007": 7, "0": None, "123456789": None, "12a": None, "-5": None, " 42\n": 42,
           "99999999": 99999999, "1e3": None, "": None}
    for k, v in ids.items():
        assert _one(spark, clean_id, k) == v, k
    emails = {"A.B@Example.org": "a.b@example.org", "a@b": None, "a..b@example.org": None,
              " x@y.co ": "x@y.co", "a@-b.com": None, "é@x.org": None}
    for k, v in emails.items():
        assert _one(spark, clean_email, k) == v, k
