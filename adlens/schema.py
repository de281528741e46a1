"""The ad request log's fixed, positional schema and the device-id column groups.

The delivered log is a comma-joined line of 85 fields. Position decides meaning, so the
schema is written out once here, in field order, and every parser and reader uses it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 log fields in delivery order, with their stored types.
LOG_FIELDS: list[tuple[str, str]] = [
    ("sessionid", "string"), ("advertisersid", "int"), ("adorderid", "int"),
    ("adcreativeid", "int"), ("adplatformproviderid", "int"), ("sdkversion", "string"),
    ("adplatformkey", "string"), ("putinmodeltype", "int"), ("requestmode", "int"),
    ("adprice", "double"), ("adppprice", "double"), ("requestdate", "string"),
    ("ip", "string"), ("appid", "string"), ("appname", "string"),
    ("uuid", "string"), ("device", "string"), ("client", "int"),
    ("osversion", "string"), ("density", "string"), ("pw", "int"),
    ("ph", "int"), ("long", "string"), ("lat", "string"),
    ("provincename", "string"), ("cityname", "string"), ("ispid", "int"),
    ("ispname", "string"), ("networkmannerid", "int"), ("networkmannername", "string"),
    ("iseffective", "int"), ("isbilling", "int"), ("adspacetype", "int"),
    ("adspacetypename", "string"), ("devicetype", "int"), ("processnode", "int"),
    ("apptype", "int"), ("district", "string"), ("paymode", "int"),
    ("isbid", "int"), ("bidprice", "double"), ("winprice", "double"),
    ("iswin", "int"), ("cur", "string"), ("rate", "double"),
    ("cnywinprice", "double"), ("imei", "string"), ("mac", "string"),
    ("idfa", "string"), ("openudid", "string"), ("androidid", "string"),
    ("rtbprovince", "string"), ("rtbcity", "string"), ("rtbdistrict", "string"),
    ("rtbstreet", "string"), ("storeurl", "string"), ("realip", "string"),
    ("isqualityapp", "int"), ("bidfloor", "double"), ("aw", "int"),
    ("ah", "int"), ("imeimd5", "string"), ("macmd5", "string"),
    ("idfamd5", "string"), ("openudidmd5", "string"), ("androididmd5", "string"),
    ("imeisha1", "string"), ("macsha1", "string"), ("idfasha1", "string"),
    ("openudidsha1", "string"), ("androididsha1", "string"), ("uuidunknow", "string"),
    ("userid", "string"), ("iptype", "int"), ("initbidprice", "double"),
    ("adpayment", "double"), ("agentrate", "double"), ("lomarkrate", "double"),
    ("adxrate", "double"), ("title", "string"), ("keywords", "string"),
    ("tagid", "string"), ("callbackdate", "string"), ("channelid", "string"),
    ("mediatype", "int"),
]

LOG_WIDTH = len(LOG_FIELDS)

_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}

LOG_SCHEMA = T.StructType([T.StructField(n, _TYPES[t], True) for n, t in LOG_FIELDS])

NUMERIC_FIELDS: list[tuple[str, str]] = [(n, t) for n, t in LOG_FIELDS if t != "string"]

# Device-id columns with their id prefixes, in the order that builds a row's id list:
# the five raw ids, then their md5 digests, then their sha1 digests.
ID_COLUMNS: list[tuple[str, str]] = [
    ("imei", "TM"), ("mac", "MC"), ("idfa", "ID"), ("androidid", "AOD"), ("openudid", "OD"),
    ("imeimd5", "TMM"), ("macmd5", "MCM"), ("idfamd5", "IDM"), ("androididmd5", "AODM"),
    ("openudidmd5", "ODM"),
    ("imeisha1", "TMS"), ("macsha1", "MCS"), ("idfasha1", "IDS"), ("androididsha1", "AODS"),
    ("openudidsha1", "ODS"),
]

# The order used to pick one preferred id per row: openudid comes before androidid here.
PREFERRED_ID_COLUMNS: list[tuple[str, str]] = [
    ("imei", "TM"), ("mac", "MC"), ("idfa", "ID"), ("openudid", "OD"), ("androidid", "AOD"),
    ("imeimd5", "TMM"), ("macmd5", "MCM"), ("idfamd5", "IDM"), ("openudidmd5", "ODM"),
    ("androididmd5", "AODM"),
    ("imeisha1", "TMS"), ("macsha1", "MCS"), ("idfasha1", "IDS"), ("openudidsha1", "ODS"),
    ("androididsha1", "AODS"),
]
