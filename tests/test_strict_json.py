"""Malformed JSON never passes for a good value."""

from pyspark.sql import functions as F

from adlens.functions.maps import clean_decimal_map, substitute_params
from adlens.operators.geo import decode_reply, reply_ok

# Deliberately corrupted texts, made up for the test.
BAD = ['{"0101":"1"} junk', "{'0101':'1'}", '{"0101":"1"}{"0102":"2"}', '{"0101":"1"},{"0102":"2"}', '{"0101":', "", None,
       '{"0101":"1"}] junk', '{"0101":"1"}],[{"0102":"2"}', '{"0101":"1"}]', '{"0101":"1"}} junk', '{"0101":"1"}, "z":{"0102":"2"}',
       '{"0101":"1"},"end":{"read":[1]}} junk', '{"0101":"1"},"end":{"read":[1]},"x":{"a":"b"}']


def test_maps_and_templates_reject_malformed_text(spark):
    rows = spark.createDataFrame([(t,) for t in BAD], "j string")
    out = rows.select(clean_decimal_map(F.col("j")).alias("m"), substitute_params(F.lit("a 0101"), F.col("j")).alias("t")).collect()
    assert [(r["m"], r["t"]) for r in out] == [(None, "a 0101")] * len(BAD)
    good = spark.createDataFrame([('{"0101":"7"}',)], "j string")
    assert good.select(substitute_params(F.lit("a 0101"), F.col("j"))).first()[0] == "a 7"


def test_replies_need_one_well_formed_object(spark):
    bodies = ['{"status":0,"result":{"formatted_address":"x"}}', '{"status":0} junk', "{'status':0}", '{"status":0}{"status":0}', '{"status":1}', '{"status":0}] junk', '{"status":0},"x":1']
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    ok, address, _ = decode_reply(F.lit(200), F.col("body"))
    out = rows.select(reply_ok(F.lit(200), F.col("body")), ok, address).collect()
    assert [tuple(r) for r in out] == [(True, True, "x")] + [(False, False, None)] * 6
