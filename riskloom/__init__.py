"""riskloom: loan-default classification as distributed Spark jobs.

The package cleans and deduplicates raw loan rows, encodes and splits them,
standardises features, fits five classifier families, evaluates them with exact
ROC curves and Youden-optimal cut-offs, and keeps run records, summaries and
saved models as tables. Everything takes and returns Spark DataFrames.

Subpackages:

* ``functions``  column-expression helpers (text cleaning, hashing, math)
* ``sources``    table readers, CSV-line parsing, split storage, run tables
* ``operators``  DataFrame-in/DataFrame-out building blocks and model fitters
* ``plans``      end-to-end jobs (preparation, training, scoring) and queries
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
