"""ordermart: a Spark-native loader and warehouse for e-commerce order extracts.

It reads loosely structured order and order-line extracts, conforms them to one
typed raw table, runs data-quality checks that can stop a load, incrementally
maintains a date dimension, a product dimension and a line-grain order fact with
stable surrogate keys, and answers profit reports over them.

Everything is expressed with DataFrame and Spark SQL operations so that Catalyst
plans the work; see ``ordermart.jobs`` for one runnable job per report or load.
"""

__all__ = ["schemas", "session"]
