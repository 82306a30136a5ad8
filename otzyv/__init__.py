"""otzyv: review-text analytics on Spark DataFrames.

Cleans and tokenises review exports, lemmatises them against a lexicon, builds
word-frequency dictionaries from frequency lists and HTML dictionary pages,
corrects spelling with a distributed fuzzy join, learns word vectors, trains
one binary classifier per review aspect and reports precision, recall,
F-scores and curve areas as tables.

Subpackages:

* ``sources``   -- readers of the raw line tables and the writers of results
* ``functions`` -- Column-level building blocks (tokenising, validation, hashing)
* ``operators`` -- DataFrame-to-DataFrame operators
* ``plans``     -- end-to-end jobs over a folder of input tables
* ``streaming`` -- Structured Streaming versions of the ingest and dictionary jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
