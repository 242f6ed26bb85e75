"""Declared schemas of every record the jobs read or write.

Nothing is inferred: JSON, message payloads and Parquet scans are read with
these types so that a malformed record fails to parse instead of silently
changing a column's type.
"""

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
STR_ARRAY = T.ArrayType(T.StringType())


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


REVIEW = _struct(
    ("business_id", S), ("cool", L), ("date", S), ("funny", L), ("review_id", S),
    ("stars", L), ("text", S), ("type", S), ("useful", L), ("user_id", S),
)
REVIEW_FIELDS = REVIEW.fieldNames()

BUSINESS = _struct(
    ("address", S), ("attributes", STR_ARRAY), ("business_id", S), ("categories", STR_ARRAY),
    ("city", S), ("hours", STR_ARRAY), ("is_open", L), ("latitude", D), ("longitude", D),
    ("name", S), ("neighborhood", S), ("postal_code", S), ("review_count", L), ("stars", D),
    ("state", S), ("type", S),
)
BUSINESS_FIELDS = BUSINESS.fieldNames()
BUSINESS_LIST_FIELDS = ("attributes", "categories", "hours")

TIP = _struct(("business_id", S), ("date", S), ("likes", L), ("text", S), ("type", S), ("user_id", S))
CHECKIN = _struct(("business_id", S), ("time", STR_ARRAY), ("type", S))

# The eleven compliment counters of a user record, in field order.
COMPLIMENTS = ("cool", "cute", "funny", "hot", "list", "more", "note", "photos", "plain",
               "profile", "writer")
USER = _struct(
    ("average_stars", D),
    *[(f"compliment_{c}", L) for c in COMPLIMENTS],
    ("cool", L), ("elite", STR_ARRAY), ("fans", L), ("friends", STR_ARRAY), ("funny", L),
    ("name", S), ("review_count", L), ("type", S), ("useful", L), ("user_id", S),
    ("yelping_since", S),
)
USER_FIELDS = USER.fieldNames()

TIP = _struct(("business_id", S), ("date", S), ("likes", L), ("text", S), ("type", S),
              ("user_id", S))
CHECKIN = _struct(("business_id", S), ("time", STR_ARRAY), ("type", S))

TAGGED_POST = _struct(("postid", L), ("typeid", I), ("tags", STR_ARRAY), ("creationdate", L))
TITLED_POST = _struct(("postid", L), ("typeid", I), ("title", S), ("creationdate", L))
LABELLED_POST = _struct(("postid", L), ("posttype", S), ("title", S), ("creationdate", L))
POST_LINE = _struct(("line_no", L), ("value", S), ("arrived_at", T.TimestampType()))

MESSAGE = _struct(("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", S),
                  ("partition", I), ("offset", L), ("timestamp", T.TimestampType()))

EMPLOYEE_V1 = _struct(("firstName", S), ("lastName", S), ("age", I), ("phoneNumber", S))
EMPLOYEE_V2 = _struct(("firstName", S), ("lastName", S), ("age", I), ("phoneNumber", S),
                      ("email", S))

ORDER_COMMAND = _struct(("order_id", S), ("seq", L), ("kind", S), ("username", S),
                        ("quantity", I), ("product", S), ("price", D),
                        ("issued_at", T.TimestampType()))
ORDER_EVENT = _struct(("order_id", S), ("seq", L), ("kind", S), ("quantity", I),
                      ("product", S), ("price", D))
ORDER_DECISION = _struct(("order_id", S), ("seq", L), ("kind", S), ("outcome", S),
                         ("status", S), ("total", D))
ORDER_STATE = _struct(("order_id", S), ("status", S), ("total", D))

ACCOUNT = _struct(("id", L), ("userid", S), ("username", S), ("password", S), ("email", S),
                  ("verified", B))
SIGNUP = _struct(("email", S), ("username", S), ("password", S),
                 ("requested_at", T.TimestampType()))
INGEST_CURSOR = _struct(("restaurantid", S), ("maxid", L), ("ingesttime", T.TimestampType()))

# Schemas by the record kind names used for JSON files and topics.
ENTITY_SCHEMAS = {
    "business": BUSINESS,
    "review": REVIEW,
    "user": USER,
    "tip": TIP,
    "checkin": CHECKIN,
}
