"""tremorlab: Spark analytics for strong-motion accelerometer readings.

The library reads delivered readings (typed tables or raw comma-separated
lines), validates them per analysis, and computes grouped means, exact upper
medians, population deviations, threshold exceedance rankings, monthly trend
rankings, least-squares fits and a logistic hazard model. Every analysis is a
function from DataFrames to a DataFrame built of Spark SQL expressions, so
Catalyst plans the scans, partial aggregates and shuffles.

Sub-packages:

* ``functions``  column expressions (trimming, number checks, peaks, dates, formatting)
* ``sources``    readers and writers for tables, delivered lines, stage files and model history
* ``operators``  generic table operators (moments, order statistics, trends, fits, descent)
* ``plans``      the analyses, binding operators to the readings' columns
* ``streaming``  Structured Streaming jobs that keep the results current
* ``jobs``       entry points that take a folder of tables
"""

__version__ = "0.1.0"
