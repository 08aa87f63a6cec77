"""The typed ad log: 85 columns in the fixed positional order of the raw log format.

Raw log lines carry no header, so the position of a field is its identity. The same
order is the column order of the typed Parquet log, which is what every report reads.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column names and kinds in log-field order ("s" string, "i" 32-bit integer, "d" double).
LOG_FIELDS: tuple[tuple[str, str], ...] = (
    ("sessionid", "s"), ("advertisersid", "i"), ("adorderid", "i"), ("adcreativeid", "i"), ("adplatformproviderid", "i"),
    ("sdkversion", "s"), ("adplatformkey", "s"), ("putinmodeltype", "i"), ("requestmode", "i"), ("adprice", "d"),
    ("adppprice", "d"), ("requestdate", "s"), ("ip", "s"), ("appid", "s"), ("appname", "s"),
    ("uuid", "s"), ("device", "s"), ("client", "i"), ("osversion", "s"), ("density", "s"),
    ("pw", "i"), ("ph", "i"), ("long", "s"), ("lat", "s"), ("provincename", "s"),
    ("cityname", "s"), ("ispid", "i"), ("ispname", "s"), ("networkmannerid", "i"), ("networkmannername", "s"),
    ("iseffective", "i"), ("isbilling", "i"), ("adspacetype", "i"), ("adspacetypename", "s"), ("devicetype", "i"),
    ("processnode", "i"), ("apptype", "i"), ("district", "s"), ("paymode", "i"), ("isbid", "i"),
    ("bidprice", "d"), ("winprice", "d"), ("iswin", "i"), ("cur", "s"), ("rate", "d"),
    ("cnywinprice", "d"), ("imei", "s"), ("mac", "s"), ("idfa", "s"), ("openudid", "s"),
    ("androidid", "s"), ("rtbprovince", "s"), ("rtbcity", "s"), ("rtbdistrict", "s"), ("rtbstreet", "s"),
    ("storeurl", "s"), ("realip", "s"), ("isqualityapp", "i"), ("bidfloor", "d"), ("aw", "i"),
    ("ah", "i"), ("imeimd5", "s"), ("macmd5", "s"), ("idfamd5", "s"), ("openudidmd5", "s"),
    ("androididmd5", "s"), ("imeisha1", "s"), ("macsha1", "s"), ("idfasha1", "s"), ("openudidsha1", "s"),
    ("androididsha1", "s"), ("uuidunknow", "s"), ("userid", "s"), ("iptype", "i"), ("initbidprice", "d"),
    ("adpayment", "d"), ("agentrate", "d"), ("lomarkrate", "d"), ("adxrate", "d"), ("title", "s"),
    ("keywords", "s"), ("tagid", "s"), ("callbackdate", "s"), ("channelid", "s"), ("mediatype", "i"),
)

N_LOG_FIELDS = len(LOG_FIELDS)

_SPARK_TYPES = {"s": T.StringType(), "i": T.IntegerType(), "d": T.DoubleType()}

LOG_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in LOG_FIELDS]
)

INT_COLUMNS = tuple(name for name, kind in LOG_FIELDS if kind == "i")
DOUBLE_COLUMNS = tuple(name for name, kind in LOG_FIELDS if kind == "d")

# Device identifiers in user-key priority order: the plain forms, then md5, then sha1,
# each with the kind prefix its user key carries.
DEVICE_ID_PREFIXES: tuple[tuple[str, str], ...] = (
    ("imei", "IM#"), ("mac", "MC#"), ("idfa", "ID#"), ("androidid", "AD#"), ("openudid", "OU#"),
    ("imeimd5", "IMM#"), ("macmd5", "MCM#"), ("idfamd5", "IDM#"), ("androididmd5", "ADM#"),
    ("openudidmd5", "OUM#"),
    ("imeisha1", "IMS#"), ("macsha1", "MCS#"), ("idfasha1", "IDS#"), ("androididsha1", "ADS#"),
    ("openudidsha1", "OUS#"),
)

DEVICE_ID_COLUMNS = tuple(name for name, _ in DEVICE_ID_PREFIXES)

assert N_LOG_FIELDS == 85
