"""awardlens: composition analysis of award completion counts on Apache Spark.

Yearly wide count tables are cleaned (canonical codes, latest revisions), filtered by code lists such as
STEM fields, reshaped between wide and long form, and turned into demographic shares, cross-tabs,
population baselines, equal-depth subsamples, multi-year trends and chart-ready tables. Every analysis is
a lazy DataFrame-in, DataFrame-out function; see ``awardlens.plans``.
"""

__version__ = "0.1.0"
