"""DataFrame -> DataFrame transforms for invoices, flows, persons, words, topics, graphs and
synthetic tables. They work on batch and streaming input alike where the operation allows."""
