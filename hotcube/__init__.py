"""hotcube: space-time hot-spot analysis (Getis-Ord Gi*) as Spark DataFrame jobs.

Start with :mod:`hotcube.plans.hotspots` (points in, ranked hot spots out),
:mod:`hotcube.queries` (ready-made queries over a folder of tables) or the
command line in :mod:`hotcube.cli`.
"""

__version__ = "0.1.0"
