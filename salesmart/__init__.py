"""salesmart: retail invoice analytics on Spark DataFrames.

Raw invoice lines land as bronze, are cleaned into silver and summarised into
gold tables (customer recency/frequency/monetary features, sales KPIs, a
product catalog), customers are segmented with k-means, and every layer can be
audited.  All work is expressed with the DataFrame and MLlib APIs so that
Catalyst plans it and the cluster runs it.

Sub-packages:

* ``functions``  - column builders (amounts, calendar parts, strict parsing).
* ``sources``    - table readers and writers, CSV line parsing.
* ``operators``  - cleaning, aggregation, features, clustering, quality checks.
* ``plans``      - jobs and named reports composed from the operators.
* ``streaming``  - incremental versions of the ingest, cleaning and KPI jobs.
"""

__version__ = "0.1.0"
