-- Each landed file with its JSON value, and with its elements if it is an array.
SELECT * EXCLUDE (content), try(decode(content)::JSON) AS body,
       IF(json_type(body) = 'ARRAY', json_extract(body, '$[*]'), NULL) AS elements
FROM inbox_files WHERE folder IN ('notices', 'audit', 'bulletin')
