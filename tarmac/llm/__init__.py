"""Jobs that prepare text corpora, embeddings and chat logs for model training."""
