"""Monthly financial close of a rental-property portfolio, as Spark jobs.

The package turns delivered booking, financial and feedback feeds into current
records, builds the consolidated reporting view and the 17-column monthly
snapshot, reports the close, exports and re-loads monthly CSV files with key
checks and upserts, and answers read-only questions over the view.

Modules:

* ``sources``   -- reading inputs with declared schemas, CSV export and import
* ``functions`` -- column expressions: money, months, regions, complaints, text
* ``operators`` -- DataFrame-to-DataFrame steps: current records, upserts, checks
* ``plans``     -- the jobs, each a function of ``(spark, root, ...)``
* ``streaming`` -- the same end states maintained from streamed feeds
"""

__all__ = ["session", "schemas"]
