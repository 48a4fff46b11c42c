"""Road-crash analytics on Spark.

Turns a raw crash extract into typed, de-duplicated current crashes; derives
lighting, casualty and severity measures; searches contributing factors; ranks
crashes by place, hour and vehicle type; reconciles crashes with revisions,
person records and postal areas; keeps results current from a streaming feed;
and trains and evaluates severity models with Spark ML.
"""

__all__ = ["jobs", "schema"]
