"""Product analysis: categorisation, ABC classification and demand."""
