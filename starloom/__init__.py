"""starloom: a marketplace star schema and its analytics as composable Spark jobs.

Raw extracts (orders, items, payments, reviews, customers, sellers, products,
postal-code geolocation, category translation) are loaded from CSV within a
bad-record budget, staged, modelled into item and payment facts with their
dimensions, versioned as type-2 history, checked by data-quality assertions
and reported on.  Every step is a DataFrame function on built-in Spark; the
package holds no engine of its own.

Subpackages:

* ``sources``   -- reading raw tables and CSV files, versioned table storage.
* ``functions`` -- Column expressions shared by the models.
* ``operators`` -- schema-agnostic operators: calendar, history, quality
  assertions, geo centroids and clustering, graph components, sketches.
* ``plans``     -- the commerce models, reports, checks and whole-run jobs.
* ``streaming`` -- Structured Streaming versions of ingestion and history.
"""

__version__ = "0.1.0"
