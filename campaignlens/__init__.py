"""Campaign analytics on Spark.

Attributes store traffic, order lines, staff-chat contact adds and member
registrations to retail marketing campaigns and their in-store or off-site
venues, and builds the reporting tables a campaign team reads.

Subpackages:

* ``sources``   - typed readers for the eight input tables and the report sink.
* ``functions`` - column expressions shared by every job (UTC days, id casts,
  JSON payload decoding, net sales, audit columns).
* ``operators`` - reusable DataFrame operators: calendar interval joins,
  identity lookup, cohorts and segment measures.
* ``plans``     - the report jobs and the analyses built on them.
* ``streaming`` - Structured Streaming versions of the event-driven jobs.
"""

from campaignlens.config import RunConfig

__all__ = ["RunConfig"]
