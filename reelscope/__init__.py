"""Catalog analytics for video subscription services, on Spark.

Archived crawl responses and staged crawler items become a typed catalog of films
and series (``operators.extract``, ``operators.web``, ``operators.cleanse``,
``operators.validate``), which loads append to a catalog store in batch
(``plans.ingest``) or as a stream (``streaming.ingest``). Per-provider reports
(``operators.reports``) feed long-form series, scores, rankings and dashboard
pages (``operators.reshape``, ``operators.scores``, ``plans.dashboard``).

Every job in ``plans`` takes a Spark session and a folder of tables and returns
a lazy DataFrame.
"""
