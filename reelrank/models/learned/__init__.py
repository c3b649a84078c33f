"""Models trained by gradient descent, with embeddings kept in distributed tables throughout."""
