"""Training-data operators over document, conversation and embedding tables.

Each module holds one operator and the job that applies it to the tables of a
data folder. Nothing outside this package imports it.
"""
