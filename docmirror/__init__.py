"""docmirror: keep search-ready film documents in step with relational tables, on Spark.

The library reads a film catalogue (films, people, genres and their many-to-many
links), finds what changed since the saved cursors, rebuilds the nested search
documents those changes touch, validates them against the collections' strict
models, and writes them to document collections or a bulk search endpoint.  It
also turns the catalogue's English and Russian text into term tables, audits
links and stored documents, and reports on the change feed and bulk replies.

Every step is a function from DataFrames to DataFrames; the jobs in
``docmirror.jobs`` wire them to table locations.
"""

__version__ = "0.1.0"
