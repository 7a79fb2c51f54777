"""Operators that prepare text corpora for training language models.

=====================  =====================================================================================
``site_templates``     main text extraction from web pages, with per-host boilerplate removal
``permutation_index``  approximate nearest neighbour search over embeddings
``personal_data``      PII spans: e-mail addresses, network addresses, cards, phones, accounts and secrets
``near_duplicates``    clustering of exact and near duplicates
``language_model``     log-probabilities of texts under a model trained on the corpus
``url_filter``         URL filtering with allow/block rules and character models trained on them
``phrase_index``       detection of benchmark contamination in training documents
``sharding``           shard assignment that minimises capacity without splitting groups
``mixing``             token budget allocation across domains, languages and sources
``toxicity``           toxicity scores and evidence from the nearest labelled examples
=====================  =====================================================================================

``queries`` applies each operator to its standard table. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
