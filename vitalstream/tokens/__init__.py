"""Push token lifecycle: when each token was active, and which tokens belong to the same phone."""
