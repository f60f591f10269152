"""boutlake: a Spark engine for combat-sports results and betting markets.

It cleans fight histories, extracts fighter profiles and fight cards from
captured web pages, turns nested bookmaker quotes into margin-free
probabilities, builds matchup features, summarises careers, scores matchups
and measures predictions against the market.  Subpackages:

* ``functions`` -- column expressions (text parsing, odds math);
* ``sources``   -- readers and writers of the raw tables and stored datasets;
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks;
* ``plans``     -- whole jobs taking ``(spark, data_dir, ...)``;
* ``streaming`` -- Structured Streaming jobs over arriving odds snapshots.
"""

__version__ = "0.1.0"
