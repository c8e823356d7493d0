import datetime as dt

from pyspark.sql import types as T

from reachlens.schemas import WEB_EVENTS


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows(df_or_rows):
    data = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    return sorted((tuple(norm(x) for x in r) for r in data), key=repr)


def param(key, s=None, i=None, f=None, d=None):
    return {"key": key, "value": {"string_value": s, "int_value": i, "float_value": f, "double_value": d}}


def event(shard, name, params, user="u1", stream="1", date=None, ts=None, platform="WEB",
          source=None):
    """One made-up web event for a test."""
    return {
        "shard": shard, "event_date": date or shard.replace("intraday_", ""),
        "event_timestamp": ts or dt.datetime(2024, 1, 15, 12, 0), "event_name": name,
        "event_params": params, "user_pseudo_id": user, "stream_id": stream, "platform": platform,
        "traffic_source": source, "device": None,
    }


def events_df(spark, events):
    return spark.createDataFrame(events, WEB_EVENTS)


def tagged(shard, name, source="social", medium="influencer", campaign="c1", value=None, value_int=None,
           **kw):
    params = []
    if source is not None:
        params.append(param("source", s=source))
    if medium is not None:
        params.append(param("medium", s=medium))
    if campaign is not None:
        params.append(param("campaign", s=campaign))
    if value is not None or value_int is not None:
        params.append(param("value", d=value, i=value_int))
    return event(shard, name, params, **kw)


STRING = T.StringType()
