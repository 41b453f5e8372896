"""Customer questions: request validation, prompt building and language model inference."""
