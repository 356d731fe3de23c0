"""The typed ad log: 85 columns in file order, and the device-id columns."""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 fields of a bid-log line, in file order, with their stored types.
AD_LOG_FIELDS: list[tuple[str, str]] = [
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

AD_LOG_COLUMNS: list[str] = [name for name, _ in AD_LOG_FIELDS]
AD_LOG_ARITY = len(AD_LOG_FIELDS)

_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}

AD_LOG_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in AD_LOG_FIELDS]
)

# Device-id columns in priority order (plain ids, then md5 forms, then sha1
# forms) with the prefix that names each id kind: "IM: 8600..." and so on.
ID_COLUMNS: list[tuple[str, str]] = [
    ("imei", "IM"), ("mac", "MC"), ("openudid", "OD"), ("androidid", "AD"), ("idfa", "ID"),
    ("imeimd5", "IMM"), ("macmd5", "MCM"), ("openudidmd5", "ODM"), ("androididmd5", "ADM"),
    ("idfamd5", "IDM"),
    ("imeisha1", "IMS"), ("macsha1", "MCS"), ("openudidsha1", "ODS"), ("androididsha1", "ADS"),
    ("idfasha1", "IDS"),
]

APP_DICT_LINES_SCHEMA = "line_no bigint, value string"
STOP_WORDS_SCHEMA = "word string, file string"
GEO_CACHE_SCHEMA = "geohash string, areas array<string>, updated_at timestamp"
GEOCODE_RESPONSES_SCHEMA = "response_id bigint, location string, fetched_at timestamp, body string"
PROFILE_STORE_SCHEMA = (
    "user_key string, day date, tags array<struct<tag:string,weight:bigint>>, tags_text string"
)
GRAPH_VERTICES_SCHEMA = "id bigint, name string, age int"
GRAPH_EDGES_SCHEMA = "src bigint, dst bigint, attr int"
LOG_LINES_SCHEMA = "value string"
