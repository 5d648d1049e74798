"""Record layouts of the two topics, the change envelope, the customer document and the
risk event.

The declared document schemas follow the producers' field names, which are
case-sensitive: ``Ch``, ``Incr``, ``Score`` and ``zsetEntries`` are different fields and
are not read. Date fields are read as text and converted by a strict rule
(:func:`riskstream.functions.text.strict_date`), so that a number or a partial date
never turns into a date.
"""

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DoubleType, FloatType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampType, VariantType)

# The layout Spark's Kafka source returns (the headers column is not requested).
TOPIC_RECORD = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# Capture envelope of one change to the key-value store.
CHANGE_ENVELOPE = StructType([
    StructField("key", StringType()),
    StructField("existType", StringType()),
    StructField("ch", BooleanType()),
    StructField("incr", BooleanType()),
    StructField("zSetEntries", ArrayType(StructType([
        StructField("element", StringType()),
        StructField("score", FloatType()),
    ]))),
])

# The envelope's store key and its entries as they are, each with whatever fields it has.
SORTED_SET_WRITES = StructType([
    StructField("key", StringType()),
    StructField("zSetEntries", ArrayType(VariantType())),
])

# Customer document carried base64-encoded in a sorted-set entry; birthDay kept as text.
CUSTOMER_DOCUMENT_TEXT = StructType([
    StructField("customerName", StringType()),
    StructField("email", StringType()),
    StructField("phone", StringType()),
    StructField("birthDay", StringType()),
])

# Risk event body; riskDate kept as text.
RISK_EVENT_TEXT = StructType([
    StructField("customer", StringType()),
    StructField("score", FloatType()),
    StructField("riskDate", StringType()),
])

# Sorted-set dump of the customer set.
SNAPSHOT_MEMBER = StructType([
    StructField("member", StringType()),
    StructField("score", DoubleType()),
])
