"""Training-data operators over text, embedding and conversation tables.

Each module holds one operator; ``text_arrays`` turns Arrow batches of text into
numpy arrays of words and hashes that several of them share.
"""
