"""ledgerloom: back-office record keeping and sales analytics as Spark jobs.

Subpackages:

* ``sources``   -- reading the landed tables and feeds, landing documents, writing outputs.
* ``functions`` -- column expressions: JSON field typing, business rules, text rendering.
* ``operators`` -- reusable set-based building blocks: gap-free numbering, keyed running
  scans that split hot keys, the guarded stock fold, data-quality checks.
* ``plans``     -- the business jobs: sales star schema, payroll, inventory, examinations,
  roster and documents, access audit, printable reports.
* ``streaming`` -- incremental versions of the jobs on Structured Streaming.
"""

__all__ = ["context"]
