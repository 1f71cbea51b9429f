"""Jobs over the banking dimension data set: each takes a session and a landing folder."""
