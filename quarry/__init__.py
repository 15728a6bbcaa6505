"""quarry: text, table, stream and learning jobs expressed as Spark DataFrame plans.

Sub-packages:

* ``functions``  - column expressions (tokenisers, segmenters, decoders, line validators)
* ``sources``    - readers that turn raw inputs (text, JSON, CSV, LIBSVM, IDX, JDBC) into tables
* ``operators``  - DataFrame-in / DataFrame-out operators (word counts, TF-IDF, joins, learners)
* ``plans``      - reusable plan shapes (bounded broadcast lookups, top-k per group)
* ``streaming``  - Structured Streaming word counts with checkpointed state
* ``queries``    - ready-made jobs that read the input tables from a folder and run one operator chain
"""

__version__ = "0.1.0"
