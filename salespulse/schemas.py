"""Declared schemas of the inputs, the staging table and the post exports."""

from pyspark.sql import types as T

SALES_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

# The six fields of a sales record, in staging-table order.
SALE_COLUMNS = ["id_marca", "marca", "id_linha", "linha", "data_venda", "qtd_venda"]

SALE_RECORD = T.StructType([
    T.StructField("id_marca", T.LongType()),
    T.StructField("marca", T.StringType()),
    T.StructField("id_linha", T.LongType()),
    T.StructField("linha", T.StringType()),
    T.StructField("data_venda", T.DateType()),
    T.StructField("qtd_venda", T.LongType()),
])

COORDINATES = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
])

PLACE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("country_code", T.StringType()),
])

POST_USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("lang", T.StringType()),
])

POST = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("full_text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("user", POST_USER),
    T.StructField("coordinates", COORDINATES),
    T.StructField("place", PLACE),
    T.StructField("retweeted_status", T.StructType([T.StructField("id", T.LongType())])),
    T.StructField("fetched_at", T.TimestampType()),
])

# The thirteen fields of an original post as exported.
FLAT_POST = T.StructType([
    T.StructField("len", T.IntegerType()),
    T.StructField("ID", T.LongType()),
    T.StructField("User", T.StringType()),
    T.StructField("UserName", T.StringType()),
    T.StructField("UserLocation", T.StringType()),
    T.StructField("TweetText", T.StringType()),
    T.StructField("Language", T.StringType()),
    T.StructField("Date", T.TimestampType()),
    T.StructField("Source", T.StringType()),
    T.StructField("Likes", T.LongType()),
    T.StructField("Retweets", T.LongType()),
    T.StructField("Coordinates", COORDINATES),
    T.StructField("Place", PLACE),
])

POST_EXPORT = T.StructType([
    T.StructField("UserName", T.StringType()),
    T.StructField("TweetText", T.StringType()),
])

# Rows of the continuous post export: the post id, then the exported pair.
POST_STREAM_EXPORT = T.StructType([T.StructField("ID", T.LongType())] + POST_EXPORT.fields)
