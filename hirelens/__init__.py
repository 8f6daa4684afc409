"""hirelens: Spark jobs that land, clean, audit and analyse job-posting tables.

The library is organised the way the data flows:

* ``hirelens.sources``   reading snapshot tables, landing CSV drops, sinks
* ``hirelens.functions`` column expressions (text clean-up, parsing, salary maths)
* ``hirelens.operators`` reusable DataFrame operators (top-k, shares, medians,
  histograms, latest-version selection, connected components)
* ``hirelens.plans``     the jobs themselves: cleaning, quality, analyses,
  dashboards, refresh merges
* ``hirelens.streaming`` the continuously running variants of the landing and
  refresh jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
