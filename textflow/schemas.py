"""Declared schemas of the stored tables and message values."""

from pyspark.sql import types as T

BBOX = T.StructType([
    T.StructField("x1", T.DoubleType()),
    T.StructField("y1", T.DoubleType()),
    T.StructField("x2", T.DoubleType()),
    T.StructField("y2", T.DoubleType()),
])

CROP = T.StructType([
    T.StructField("x1", T.IntegerType()),
    T.StructField("y1", T.IntegerType()),
    T.StructField("x2", T.IntegerType()),
    T.StructField("y2", T.IntegerType()),
])

# The block store after conforming: the flag is a real boolean.
BLOCKS = T.StructType([
    T.StructField("block_id", T.StringType()),
    T.StructField("doc_id", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("block_no", T.IntegerType()),
    T.StructField("bbox", BBOX),
    T.StructField("text", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("processed", T.BooleanType()),
])

# A message log: one row per record, bytes in and bytes out.
TOPIC_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

ENTITY_LIST = T.ArrayType(T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("category", T.StringType()),
]))

SENTIMENT = T.StructType([
    T.StructField("polarity", T.DoubleType()),
    T.StructField("subjectivity", T.DoubleType()),
])

# Fields of each topic's JSON value, by exact key name.
TOPIC_FIELDS = {
    "new-document": ("filename", "docId"),
    "processed-document": ("docId",),
    "ner-finished": ("docID", "entity", "category"),
    "sentiment-ready": ("id", "content"),
    "sentiment-finished": ("polarity", "subjectivity"),
}

# Layout classes of the document layout detector, by class id.
LAYOUT_LABELS = ["Text", "Title", "List", "Table", "Figure"]
