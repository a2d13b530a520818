"""Spark jobs for college-admissions data.

The package reads enrolment plans, last year's cutoff scores, score-to-rank
sheets, school listings, saved score pages and applicant requests, and turns
them into shortlists, enriched plans, score distributions and reports.

Layout:

* ``functions``  column expressions (text cleaning, track labels, numbers)
* ``sources``    table, page and workbook readers
* ``sinks``      table publishing, workbook and HTML file writers
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      whole jobs over a folder of input tables
* ``streaming``  Structured Streaming jobs with checkpointed state
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
