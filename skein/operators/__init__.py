"""DataFrame-to-DataFrame operators, grouped by subject.

* ``ranking``    grouped counts, top-k, global row ordinals, per-group positions
* ``skew``       finding and splitting hot keys
* ``lookup``     projection, point lookups and name enrichment joins
* ``flights``    ranked flight summaries
* ``people``, ``weather``, ``spend``  grouped statistics
* ``ratings``    rating counts, popularity rankings, histories, per-user lists
* ``similarity`` co-rated pairs, cosine scores, neighbour rankings, named reports
* ``words``      tokenizing and word frequencies
* ``graph``      edges, degree, most connected vertex, breadth-first search
* ``splits``     per-user holdouts, folds, split sets, seeded random splits
* ``ml``         ALS recommendations and elastic-net regression
"""
