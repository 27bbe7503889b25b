"""Text retrieval and link analysis as Spark DataFrame jobs.

Subpackages:

* ``functions`` - column expressions: the term tokenizer, wiki markup patterns,
  Java-style number printing;
* ``sources`` - readers and writers of corpora, wiki dumps and the stored
  text layouts of indexes, hits, postings and link-rank state;
* ``operators`` - DataFrame-to-DataFrame building blocks: TF-IDF weighting,
  search, ranking, link extraction, link-rank iteration, query-log analytics;
* ``plans`` - complete jobs, one per report or table, over a folder of tables;
* ``streaming`` - the incremental versions of jobs over arriving rows.
"""
