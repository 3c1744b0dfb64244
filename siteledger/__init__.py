"""siteledger: reporting jobs of a product-comparison site, built on Spark.

The package turns the site's raw tables (click log, product catalog, field
change log, CMS pages and components, report settings and partner quote
responses) into the reports its teams read:

* click reports: month-to-date clicks, applications and spend per provider
  report, in long cell form with subtotals and totals (``plans.click_reports``);
* page listings: which published pages embed which products and how fresh
  those pages are (``plans.listings``);
* change impact: which catalog products changed since the last run and which
  pages need editing (``plans.change_impact``, ``streaming``);
* quote flattening: partner JSON responses as flat record tables
  (``plans.quotes``).

Every function takes and returns Spark DataFrames or Columns; nothing reads
the clock, and every time-dependent step takes its run date as an argument.
"""

__version__ = "0.1.0"
