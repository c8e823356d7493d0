"""Declared schemas of the inputs and outputs.

Inputs are read with these schemas instead of inferring them, so every job
sees the same types and the parquet scan reads only the columns a plan uses.
"""

from pyspark.sql import types as T

PARAM_VALUE = T.StructType([
    T.StructField("string_value", T.StringType()),
    T.StructField("int_value", T.LongType()),
    T.StructField("float_value", T.DoubleType()),
    T.StructField("double_value", T.DoubleType()),
])

EVENT_PARAM = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", PARAM_VALUE),
])

WEB_EVENTS = T.StructType([
    T.StructField("shard", T.StringType()),
    T.StructField("event_date", T.StringType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_params", T.ArrayType(EVENT_PARAM)),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("stream_id", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("traffic_source", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("source", T.StringType()),
    ])),
    T.StructField("device", T.StructType([
        T.StructField("category", T.StringType()),
        T.StructField("operating_system", T.StringType()),
    ])),
])

AD_REPORT = T.StructType([
    T.StructField("export_file", T.StringType()),
    T.StructField("row_pos", T.LongType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("reporting_starts", T.StringType()),
    T.StructField("reporting_ends", T.StringType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("ad_set_id", T.LongType()),
    T.StructField("ad_set_name", T.StringType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("ad_name", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("reach", T.LongType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("clicks_all", T.LongType()),
    T.StructField("purchases", T.LongType()),
    T.StructField("purchases_conversion_value", T.DoubleType()),
    T.StructField("amount_spent_gbp", T.DoubleType()),
])

# Workbook header -> column name used in ad_report.
AD_REPORT_HEADERS = {
    "Reporting starts": "reporting_starts",
    "Reporting ends": "reporting_ends",
    "Campaign ID": "campaign_id",
    "Campaign name": "campaign_name",
    "Ad set ID": "ad_set_id",
    "Ad set name": "ad_set_name",
    "Ad ID": "ad_id",
    "Ad name": "ad_name",
    "Day": "day",
    "Reach": "reach",
    "Impressions": "impressions",
    "Clicks (all)": "clicks_all",
    "Purchases": "purchases",
    "Purchases conversion value": "purchases_conversion_value",
    "Amount spent (GBP)": "amount_spent_gbp",
}

# The eight workbook columns the paid facts are built from.
AD_REQUIRED_HEADERS = ["Day", "Campaign name", "Ad name", "Reach", "Clicks (all)",
                       "Purchases", "Purchases conversion value", "Amount spent (GBP)"]

POST_EXPORT = T.StructType([
    T.StructField("export_file", T.StringType()),
    T.StructField("row_pos", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("account_username", T.StringType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("duration_sec", T.StringType()),
    T.StructField("publish_time", T.StringType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("post_type", T.StringType()),
    T.StructField("data_comment", T.StringType()),
    T.StructField("date_label", T.StringType()),
    T.StructField("views", T.StringType()),
    T.StructField("reach", T.StringType()),
    T.StructField("likes", T.StringType()),
    T.StructField("shares", T.StringType()),
    T.StructField("follows", T.StringType()),
    T.StructField("comments", T.StringType()),
    T.StructField("saves", T.StringType()),
])

# Export header -> column name used in post_export.
POST_EXPORT_HEADERS = {
    "Post ID": "post_id",
    "Account ID": "account_id",
    "Account username": "account_username",
    "Account name": "account_name",
    "Description": "description",
    "Duration (sec)": "duration_sec",
    "Publish time": "publish_time",
    "Permalink": "permalink",
    "Post type": "post_type",
    "Data comment": "data_comment",
    "Date": "date_label",
    "Views": "views",
    "Reach": "reach",
    "Likes": "likes",
    "Shares": "shares",
    "Follows": "follows",
    "Comments": "comments",
    "Saves": "saves",
}

# Columns a file must have to count as a post export.
POST_REQUIRED_HEADERS = ["Account username", "Post type", "Publish time", "Likes", "Saves"]

EXPORT_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("header", T.ArrayType(T.StringType())),
])

POST_SNAPSHOT_STORED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("creator", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("handle", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("reach", T.LongType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("comments", T.LongType()),
    T.StructField("saves", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("gifted", T.BooleanType()),
    T.StructField("paid", T.BooleanType()),
])

SNAPSHOT_COLUMNS = [f.name for f in POST_SNAPSHOT_STORED.fields]

CREATOR_DIRECTORY = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("creator", T.StringType()),
])
PAID_ROSTER = T.StructType([T.StructField("username", T.StringType())])
OWNED_ACCOUNTS = T.StructType([T.StructField("username", T.StringType())])
AD_ALIASES = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("creator_name", T.StringType()),
])

TABLE_SCHEMAS = {
    "web_events": WEB_EVENTS,
    "ad_report": AD_REPORT,
    "post_export": POST_EXPORT,
    "export_files": EXPORT_FILES,
    "post_snapshot": POST_SNAPSHOT_STORED,
    "creator_directory": CREATOR_DIRECTORY,
    "paid_roster": PAID_ROSTER,
    "owned_accounts": OWNED_ACCOUNTS,
    "ad_aliases": AD_ALIASES,
}

TRAFFIC_REPORT = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("creator", T.StringType()),
    T.StructField("campaign", T.StringType()),
    T.StructField("sessions", T.LongType()),
    T.StructField("transactions", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
])
