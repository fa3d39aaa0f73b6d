"""Domain jobs: each public function builds one result DataFrame."""
